"""Tests for key lookups in a hash-partitioned table."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from snagmine.scratch import create_local_df, materialize
from snagmine.sources.sharded import ShardedTable
from tests.support import rows


def make_numbered_terms(spark):
    return materialize(
        spark.range(2000).select(F.concat(F.lit("t"), "id").alias("term"), "id")
    )


def keys(spark, *terms: str | None):
    return create_local_df(spark, zip(terms), "term string")


def test_fetch_reads_only_shards_of_requested_keys(spark):
    table = ShardedTable.of(make_numbered_terms(spark), "term", shard_bytes=1000)
    matching_paths = {
        path
        for (path,) in rows(
            table.rows.filter("id IN (7, 1999)").select("_metadata.file_path")
        )
    }
    other_paths = {urlparse(path).path for path in table.rows.inputFiles()} - {
        urlparse(path).path for path in matching_paths
    }
    assert len(other_paths) > 10
    assert rows(table.fetch(keys(spark, "t7", "absent", None))) == [("t7", 7)]

    # Deliberately corrupt the other shards so that reading any of them fails.
    for path in other_paths:
        Path(path).write_text("not Parquet")
    assert rows(table.fetch(keys(spark, "t7", "t1999", "t7"))) == [
        ("t1999", 1999),
        ("t7", 7),
    ]
    assert rows(table.fetch(keys(spark))) == []


def test_small_table_is_not_copied(spark):
    terms_df = make_numbered_terms(spark)
    table = ShardedTable.of(terms_df, "term")
    assert table.rows is terms_df
    assert rows(table.fetch(keys(spark, "t7"))) == [("t7", 7)]


def test_fetch_from_empty_table_returns_no_rows(spark):
    table = ShardedTable.of(
        materialize(make_numbered_terms(spark).filter("id < 0")), "term", shard_bytes=10
    )
    assert rows(table.fetch(keys(spark, "t7"))) == []
