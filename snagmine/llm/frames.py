"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.operators.lookup import stored_bytes
from snagmine.scratch import materialize_with_cleanup

# Below this many stored bytes per core, a table has too few row groups to keep the cores busy.
SMALL_BYTES_PER_CORE = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def clean_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def ascii_lower(word: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )


def text_key() -> Column:
    """Return a 64-bit hash of the ``text`` column."""
    return F.xxhash64("text").alias("text_key")


def document_key() -> Column:
    """Return a non-null key of ``doc_id`` and `text_key` that also distinguishes rows with null or duplicate ids."""
    return F.struct("doc_id", text_key()).alias("key")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work. Large ones are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if stored_bytes(df) < n_cores * SMALL_BYTES_PER_CORE
        else df
    )


def lottery(*keys: str) -> Column:
    """Hash `keys` to a uniform value in [0, 1), so that sampling is deterministic across retries."""
    return F.pmod(F.xxhash64(*keys, F.lit("lottery")), F.lit(1 << 52)) / (1 << 52)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows uniformly by `key` for model fitting. Inputs within the limit are kept in full."""
    fraction = 2 * max_rows / max(df.count(), 1)
    return df.filter(lottery(key) < fraction).orderBy(lottery(key)).limit(max_rows)


def nest_input_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Select `working_cols`, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *working_cols)


def restore_input_columns(
    df: DataFrame, output_cols: Mapping[str | None, Column]
) -> DataFrame:
    """Unnest the input columns, adding or replacing `output_cols` by name. Entries without a name are skipped."""
    row = F.col("row")
    for name in filter(None, output_cols):
        row = row.withField(name, output_cols[name])
    return df.select(F.inline(F.array(row)))


def run_phase(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and clean up its intermediate tables and shuffle files."""
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize_with_cleanup(spark, compute)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
