"""Topic modeling queries for resolved bugs. Each fit saves its model under `output_dir`."""

from pyspark.sql import DataFrame, SparkSession

from snagmine.operators import topics
from snagmine.operators.corpus import keep_terms
from snagmine.plans.inputs import Tracker
from snagmine.plans.topics import DEFAULT_SEED, TopicRun, learn_topics
from snagmine.schemas import TEXT_ATTRIBUTES
from snagmine.scratch import new_run_dir


def _fit_topics(
    spark: SparkSession, tables_dir: str, output_dir: str | None, seed: int
) -> TopicRun:
    corpus_df = Tracker.from_tables(spark, tables_dir).stored_corpus(*TEXT_ATTRIBUTES)
    return learn_topics(
        corpus_df, output_dir or new_run_dir(spark, "topics"), seed=seed
    )


def corpus_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the corpus size and the derived topic model priors, alpha and beta."""
    return topics.corpus_priors(Tracker.from_tables(spark, tables_dir).corpus())


def topic_model(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit five topics and return each topic's probability distribution over the vocabulary."""
    return _fit_topics(spark, tables_dir, output_dir, seed).model.weights()


def bug_topic_shares(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each resolved bug's distribution over the five topics and its dominant topic."""
    run = _fit_topics(spark, tables_dir, output_dir, seed)
    return topics.bug_topic_shares(run.corpus, run.vectors, run.model)


def topic_term_occurrences(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each resolved bug's terms and the subset that appears in any topic's top terms."""
    run = _fit_topics(spark, tables_dir, output_dir, seed)
    return keep_terms(
        run.corpus.select("id", "terms"), run.write_topic_terms(), "topic_terms"
    )


def topic_perplexity(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare five-topic and single-topic perplexity on resolved bugs. A ratio near 1 means no improvement."""
    run = _fit_topics(spark, tables_dir, output_dir, seed)
    return topics.perplexity(run.vectors, run.model)
