"""Feature hashing for terms, so separate jobs derive the same term ids without a shared vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmine.functions.text import term_hash
from snagmine.operators.lookup import lookup_join
from snagmine.scratch import materialize


def hash_terms(term_counts: DataFrame) -> DataFrame:
    """Return ``(id, term_hash, tf)``, summing the frequencies of colliding terms within each bug."""
    return term_counts.groupBy("id", term_hash(F.col("term")).alias("term_hash")).agg(
        F.sum("tf").alias("tf")
    )


def hash_collisions(corpus: DataFrame) -> DataFrame:
    """Return a single row counting the terms, occurrences and bugs affected by hash collisions."""
    occurrences = corpus.select("id", F.explode("terms").alias("term"))
    hash_stats = materialize(
        occurrences.groupBy("term")
        .count()
        .groupBy(term_hash(F.col("term")).alias("term_hash"))
        .agg(F.count("*").alias("n_terms"), F.sum("count").alias("n_occurrences"))
    )
    has_collision = F.col("n_terms") > 1
    hashed = occurrences.select("id", term_hash(F.col("term")).alias("term_hash"))
    affected = lookup_join(
        hashed,
        hash_stats.filter(has_collision).select("term_hash"),
        "term_hash",
        "left_semi",
    )
    totals = hash_stats.agg(
        F.sum("n_terms").alias("n_terms"),
        F.count("*").alias("n_hashes"),
        F.sum(F.when(has_collision, F.col("n_terms"))).alias("n_colliding_terms"),
        F.sum(F.when(has_collision, F.col("n_occurrences"))).alias(
            "n_colliding_occurrences"
        ),
    )
    return totals.fillna(0).withColumn(
        "n_affected_bugs", affected.select(F.count_distinct("id")).scalar()
    )
