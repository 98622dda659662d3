"""Monitor incoming bugs for out-of-vocabulary terms and heavy hitters."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.operators.corpus import build_term_counts
from snagmine.operators.lookup import lookup_join
from snagmine.operators.messages import message_corpus
from snagmine.scratch import materialize
from snagmine.sources.stored import VersionedTable
from snagmine.streaming.sink import BatchTable, StateTable

HEAVY_HITTER_MIN_SHARE = 0.002

UNSEEN_TERMS_SCHEMA = "term string, n bigint, n_messages bigint, first_seen timestamp, last_seen timestamp"
TERM_COUNTERS_SCHEMA = "term string, n bigint"


def unseen_terms(
    spark: SparkSession, folder: str, vocabulary: DataFrame, dictionary: DataFrame
) -> BatchTable:
    """Build a table of running statistics for terms missing from `vocabulary`, a sign that models need refitting."""

    def aggregate_stats(stats: DataFrame) -> DataFrame:
        return stats.groupBy("term").agg(
            F.sum("n").alias("n"),
            F.sum("n_messages").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    def compute_batch_stats(batch: DataFrame) -> DataFrame:
        term_stats = build_term_counts(
            message_corpus(batch, dictionary), "sent_at"
        ).withColumns(
            {
                "n": F.col("tf"),
                "n_messages": F.lit(1),
                "first_seen": F.col("sent_at"),
                "last_seen": F.col("sent_at"),
            }
        )
        return lookup_join(
            materialize(aggregate_stats(term_stats)), vocabulary, "term", "left_anti"
        )

    return BatchTable(
        spark, folder, UNSEEN_TERMS_SCHEMA, compute_batch_stats, aggregate_stats
    )


def build_heavy_hitters_table(
    spark: SparkSession,
    folder: str,
    dictionary: DataFrame,
    min_share: float = HEAVY_HITTER_MIN_SHARE,
) -> StateTable:
    """Build a table of ``(term, n_estimate, n_total)`` for every term with at least `min_share` of all occurrences.

    The state is a Misra-Gries summary of 4/`min_share` counters, merged with each batch's exact counts (Agarwal
    et al., "Mergeable Summaries", 2012). Regardless of batching, an estimate never overcounts and undercounts by at
    most `min_share`/4 of the total. The row with a null term holds the occurrences not tracked by any counter.
    """
    n_counters = math.ceil(4 / min_share)

    def update_summary(counters: DataFrame, batch: DataFrame) -> DataFrame:
        batch_terms = message_corpus(batch, dictionary).select(
            F.explode("terms").alias("term"), F.lit(1).alias("n")
        )
        merged = materialize(
            batch_terms.unionByName(counters).groupBy("term").agg(F.sum("n").alias("n"))
        )
        n = F.col("n")
        is_counter = F.col("term").isNotNull()
        top_counters = merged.filter(is_counter).orderBy(n.desc()).limit(n_counters + 1)
        threshold = top_counters.select(
            F.when(F.count("*") > n_counters, F.min(n)).otherwise(0)
        ).first()[0]
        retained_counters = merged.filter(is_counter & (n > threshold)).withColumn(
            "n", n - threshold
        )
        residual = merged.select(
            F.sum(F.when(is_counter & (n > threshold), threshold).otherwise(n)).alias(
                "n"
            )
        )
        return retained_counters.unionByName(residual, allowMissingColumns=True)

    def select_heavy_hitters(counters: DataFrame) -> DataFrame:
        total = counters.select(F.sum("n")).scalar()
        estimates = counters.select(
            "term", F.col("n").alias("n_estimate"), total.alias("n_total")
        )
        is_candidate = F.col("n_estimate") >= F.col("n_total") * (
            min_share - 1 / n_counters
        )
        return estimates.filter(F.col("term").isNotNull() & is_candidate)

    return StateTable(
        VersionedTable(spark, folder, TERM_COUNTERS_SCHEMA),
        update_summary,
        select_heavy_hitters,
    )
