"""Skew-aware joins to lookup tables of terms or codes, where a few hot keys account for most rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmine.scratch import materialize

# Fraction of rows sampled to estimate key frequencies. Affects only load balancing, not results.
SAMPLE_FRACTION = 0.01
# Target on-disk input size for a task that holds its rows in memory.
TASK_BYTES = 16 << 20


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    frequencies: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup` without sending all the rows of a hot key to one task.

    `lookup` is broadcast if it fits within ``spark.sql.autoBroadcastJoinThreshold``. If only `df` fits, as with
    a streaming micro-batch, `lookup` is first filtered to the matching keys to avoid shuffling it. Otherwise
    the join is salted. Detecting hot keys takes a pass over `df`, unless `frequencies` provides the keys and
    their ``count``. `how` must be inner, left, left_semi or left_anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    if fits_broadcast(df):
        filtered_lookup = lookup.join(
            F.broadcast(df.select(*keys).distinct()), keys, "left_semi"
        )
        return df.join(filtered_lookup, keys, how)
    if frequencies is None:
        frequencies = (
            df.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
        )
    return _salted_join(df, lookup, keys, how, _hot_keys(frequencies, keys))


def stored_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df` in bytes, based on its underlying files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to use all cores and bound the per-task input from a stored table."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        1 + stored_bytes(df) // TASK_BYTES,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is within the session's broadcast join threshold."""
    return (
        stored_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Run a shuffle join that salts the hot keys in `df` and replicates their `lookup` rows for each salt."""

    def with_salt_count(side: DataFrame) -> DataFrame:
        join_condition = F.struct(*keys) == F.col("_key")
        return (
            side.join(F.broadcast(hot_keys), join_condition, "left")
            .drop("_key")
            .fillna({"_salts": 1})
        )

    # Hashing the partition id spreads identical rows across salts. Unlike a random number, it is stable on retry.
    row_hash = F.xxhash64(*df.columns, F.spark_partition_id())
    salted = with_salt_count(df).withColumn("_salt", F.pmod(row_hash, F.col("_salts")))
    replicated = with_salt_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _hot_keys(frequencies: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys, including null, that would fill more than a quarter of a shuffle partition.

    There are at most four per partition, which bounds the broadcast size. Each key is returned with its
    number of salt buckets.
    """
    n_buckets = 4 * int(
        frequencies.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_fraction = F.try_divide("count", frequencies.select(F.sum("count")).scalar())
    salt_counts = frequencies.select(
        F.struct(*keys).alias("_key"), F.ceil(row_fraction * n_buckets).alias("_salts")
    )
    return materialize(salt_counts.filter(F.col("_salts") > 1))
