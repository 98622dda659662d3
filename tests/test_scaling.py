"""Test the utilities that distribute hot keys and large tables across tasks."""

import random
from datetime import UTC, datetime
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from snagmine.folders import exists
from snagmine.operators.lookup import lookup_join
from snagmine.operators.messages import message_delays
from snagmine.operators.numbering import number_rows, top_per_group
from snagmine.parallel import run_in_parallel
from snagmine.scratch import create_local_df, materialize, scratch_scope, get_shared_dir
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    get_physical_plan,
    rows,
    temporary_settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return spark.range(60_000, numPartitions=100).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    entries = [
        ("hot", -1),
        ("hot", -2),
        ("unused", -3),
        (None, -4),
        *((str(n), n) for n in range(250)),
    ]
    return create_local_df(spark, entries, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, table, how):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        assert rows(lookup_join(skewed, table, "key", how)) == rows(
            skewed.join(table, "key", how)
        )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct rows", "identical rows"]
)
def test_salted_lookup_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, table, columns
):
    with temporary_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = lookup_join(
            skewed.select(*columns), table.filter("value <> -2"), "key", "left"
        )
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_small_lookup_table_is_broadcast(skewed, table):
    assert "hashpartitioning" not in get_physical_plan(
        lookup_join(skewed, table, "key")
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_large_lookup_table_is_prefiltered_with_broadcast_semi_join(spark, table, how):
    large_df = spark.range(100, 100_000).selectExpr("string(id) AS key", "id")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined_df = lookup_join(table, large_df, "key", how)
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined_df)
        assert rows(joined_df) == rows(table.join(large_df, "key", how))


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(2)
    records = [(rng.choice("aaab"), value) for value in rng.sample(range(10_000), 3000)]
    df = create_local_df(spark, records, "kind string, value int")
    with temporary_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "7"}
    ):
        global_df = number_rows(df, [F.desc("value")], "n", start=10)
        per_kind_df = number_rows(df, ["value"], "n", within="kind")
    assert len(global_df.inputFiles()) == 7
    assert_rows(
        global_df,
        [
            (*record, n)
            for n, record in enumerate(
                sorted(records, key=lambda record: -record[1]), 10
            )
        ],
    )
    by_kind = (
        sorted(record for record in records if record[0] == kind) for kind in "ab"
    )
    assert_rows(
        per_kind_df,
        [(*record, n) for group in by_kind for n, record in enumerate(group)],
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_per_group(skewed, ["key"], ["id"], 3, "rank")
    )


def test_delays_use_running_max_timestamp_across_offset_buckets(spark):
    rng = random.Random(3)
    offsets = sorted(rng.sample(range(-50, 500), 200))
    epoch_seconds = [
        rng.choice([None, 2000 + offset - rng.randrange(100)]) for offset in offsets
    ]
    timestamps = (ts and datetime.fromtimestamp(ts, UTC) for ts in epoch_seconds)
    messages_df = create_local_df(
        spark, zip(offsets, timestamps), "msg_offset bigint, sent_at timestamp"
    )
    running_max = accumulate((ts or 0 for ts in epoch_seconds), max)
    assert_rows(
        message_delays(
            messages_df.withColumn("msg_partition", F.lit(0)), block_bits=2
        ).drop("msg_partition"),
        [
            (offset, ts and (max_ts - ts) * 10**6)
            for offset, ts, max_ts in zip(offsets, epoch_seconds, running_max)
        ],
    )


def test_materialized_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(spark, lambda: materialize(spark.range(3)))
    assert spark.conf.get("spark.checkpoint.dir") in unscoped_df.inputFiles()[0]
    assert exists(spark, unscoped_df.inputFiles()[0])
    assert not exists(spark, scoped_df.inputFiles()[0])


def test_non_local_master_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
