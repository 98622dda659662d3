"""Fit a topic model on resolved bugs, and save the model and each topic's top terms."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snagmine.operators.corpus import build_term_counts
from snagmine.operators.topics import N_TOPICS, TopicModel, fit_topics
from snagmine.operators.vocabulary import build_vocabulary
from snagmine.operators.weights import term_weights, weight_vectors
from snagmine.plans.inputs import Tracker
from snagmine.schemas import TEXT_ATTRIBUTES
from snagmine.scratch import materialize, scratch_scope
from snagmine.sources.tables import write_output
from snagmine.sources.word_lists import WordFiles

log = logging.getLogger(__name__)

DEFAULT_SEED = 42


@dataclass(frozen=True)
class TopicRun:
    """A saved topic model with its training corpus and vectors."""

    model: TopicModel
    corpus: DataFrame
    vectors: DataFrame
    n_docs: int
    output_dir: str

    def write_topic_terms(self) -> DataFrame:
        """Write each topic's highest-weighted terms to ``topic_terms``."""
        return write_output(self.model.top_terms(), self.output_dir, "topic_terms")


def learn_topics(
    corpus: DataFrame,
    output_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    n_topics: int = N_TOPICS,
) -> TopicRun:
    """Fit a topic model on a materialized corpus that includes both text attributes, and save it to ``topic_model``."""
    vocabulary = build_vocabulary(build_term_counts(corpus))
    vectors = materialize(
        weight_vectors(term_weights(corpus.repartition("id")), vocabulary)
    )
    model = fit_topics(vectors, vocabulary, seed=seed, n_topics=n_topics).save(
        f"{output_dir}/topic_model"
    )
    topic_run = TopicRun(model, corpus, vectors, corpus.count(), output_dir)
    log.info(
        "The corpus has %d bugs; alpha is %s and beta is %s",
        topic_run.n_docs,
        model.alpha,
        model.beta,
    )
    return topic_run


def discover_topics(
    spark: SparkSession,
    input_dir: str,
    dictionary_file: WordFiles,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    *,
    n_topics: int = N_TOPICS,
) -> DataFrame:
    """Fit a topic model on a dump's resolved bugs. Writes and returns ``(topic, term_rank, term, weight)``."""
    with scratch_scope(spark):
        corpus = Tracker.from_files(
            spark, input_dir, dictionary_file, TEXT_ATTRIBUTES
        ).stored_corpus(*TEXT_ATTRIBUTES)
        return learn_topics(
            corpus, output_dir, seed=seed, n_topics=n_topics
        ).write_topic_terms()
