"""Consecutive row numbering and top-N per group, without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snagmine.functions.arrays import nested_literal
from snagmine.scratch import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    within: str | None = None,
    start: int = 0,
    data_type: str = "int",
) -> DataFrame:
    """Add `output_col` with consecutive row numbers from `start`. `order_by` must define a total order.

    Rows are range-partitioned and numbered within each partition; only partition statistics are collected.
    If `within` is given, numbering restarts for each of its values. It must be a non-null, low-cardinality column.
    """
    sort_key = [within, *order_by] if within else list(order_by)
    partitioned = materialize(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    group = F.col(within).cast("string") if within else F.lit("")
    partition_stats = (
        partitioned.groupBy("_range", group.alias("_group"))
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )

    partition_offsets = [0] * (1 + max((row[0] for row in partition_stats), default=0))
    group_offsets: dict[str, int] = {}
    rows_before = 0
    for partition_id, group_value, first_row_id, n_rows in sorted(
        partition_stats, key=lambda row: row[2]
    ):
        partition_offsets[partition_id] = rows_before - first_row_id
        group_offsets.setdefault(group_value, rows_before)
        rows_before += n_rows

    global_index = (
        F.col("_place")
        + nested_literal(partition_offsets, "array<bigint>")[F.col("_range")]
    )
    row_number = (
        global_index
        - nested_literal(group_offsets, "map<string, bigint>")[group]
        + start
    )
    return partitioned.select(*df.columns, row_number.cast(data_type).alias(output_col))


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1 in `rank_col`.

    For `n` up to 1000 Spark applies the group limit before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)
