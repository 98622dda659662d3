"""Spark session setup for the CLI. Library functions work with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run more distinct stages than Spark's codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_local_mode_settings(num_cores: int) -> dict[str, str]:
    """Return Spark settings for local mode, tuned for many small tasks."""
    return {
        "spark.master": f"local[{num_cores}]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": str(num_cores),
        # Stay just under 2 MB: with its header, a page of exactly 2 MB uses twice as much heap.
        "spark.buffer.pageSize": "2040k",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with `settings` overriding the defaults."""
    return (
        SparkSession.builder.appName("snagmine")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. A streaming query started in the block keeps the overrides."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
