"""Incrementally update a fitted topic model with incoming bugs."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.operators.corpus import clean_texts
from snagmine.operators.lookup import lookup_join
from snagmine.operators.messages import parse_bug_messages
from snagmine.operators.topics import (
    COUNTS_BY_TERM,
    TERM_PRIOR_MASS,
    TopicModel,
    fit_topics,
    summed_counts,
)
from snagmine.operators.vocabulary import build_vocabulary
from snagmine.operators.weights import term_weights, weight_vectors
from snagmine.schemas import MESSAGE_KEY
from snagmine.scratch import materialize
from snagmine.sources.sharded import SHARD_BYTES, ShardedTable
from snagmine.sources.stored import VersionedTable
from snagmine.streaming.sink import StateTable


def build_incremental_topics_table(
    spark: SparkSession,
    folder: str,
    model: TopicModel,
    dictionary: DataFrame,
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> StateTable:
    """Build a table of ``(topic, term, weight, initial_weight)`` for `model`, updated with all bugs since its fit.

    Uses incremental expectation-maximisation (Neal and Hinton, 1998). Each bug's term weights are distributed
    over the current topics and added to their counts; earlier bugs are never reprocessed. Topic IDs are
    stable. An out-of-vocabulary term is assigned to the topics of the bugs that contain it, and has no
    initial weight. If the model is empty, a full fit is run on the first incoming bugs.

    The table stores only the count deltas from the stream. The fitted model is split into shards of `shard_bytes` when
    the stream starts, and each batch reads only the shards that contain its terms.
    """
    base_counts = ShardedTable.of(model.terms, "term", shard_bytes)
    beta = model.beta or TERM_PRIOR_MASS + 1

    def merge_counts(*dfs: DataFrame) -> DataFrame:
        counts = reduce(DataFrame.union, (df.select("term", "counts") for df in dfs))
        return counts.groupBy("term").agg(summed_counts(model.n_topics))

    def update_counts(delta_counts: DataFrame, batch: DataFrame) -> DataFrame:
        bugs = parse_bug_messages(batch).select(
            F.struct(*MESSAGE_KEY).alias("id"),
            F.col("what").alias("short_desc"),
            F.lit("").alias("resolution"),
        )
        weights = materialize(
            term_weights(clean_texts(bugs, F.col("short_desc"), dictionary))
        )
        totals = [
            *map(
                add,
                model.totals,
                delta_counts.select(summed_counts(model.n_topics)).first()[0],
            )
        ]
        if not any(totals):
            vocabulary = build_vocabulary(weights)
            vectors = materialize(weight_vectors(weights, vocabulary))
            return merge_counts(
                delta_counts,
                fit_topics(
                    vectors, vocabulary, seed=seed, n_topics=model.n_topics
                ).terms,
            )
        batch_terms = materialize(weights.select("term").distinct())
        current_counts = materialize(
            merge_counts(
                base_counts.fetch(batch_terms),
                lookup_join(delta_counts, batch_terms, "term", "left_semi"),
            )
        )
        current_model = TopicModel(
            current_counts, totals, max(model.vocab_size, 1), model.alpha, beta
        )
        return merge_counts(delta_counts, current_model.expected_counts(weights, seed))

    def compare_with_initial_weights(delta_counts: DataFrame) -> DataFrame:
        current_weights = TopicModel.of(
            merge_counts(model.terms, delta_counts), model.n_topics, model.alpha, beta
        ).weights()
        initial_weights = model.weights().select(
            "topic", "term", F.col("weight").alias("initial_weight")
        )
        return current_weights.join(initial_weights, ["topic", "term"], "left")

    return StateTable(
        VersionedTable(spark, folder, COUNTS_BY_TERM),
        update_counts,
        compare_with_initial_weights,
    )
