"""Helpers shared by the tests."""

import math
import os
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snagmine.session import overridden
from snagmine.sources.tables import TABLE_SCHEMAS, get_table_path


def get_sample_tables_dir(scale_factor: str) -> str:
    """Return the directory containing the sample bug tracker tables for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def write_parquet(path: Path | str, rows: Iterable[tuple], schema: str) -> None:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), path)


def write_tables(tables_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the bug tracker tables as Parquet. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            get_table_path(str(tables_dir), name), tables.get(name, []), schema
        )
    return str(tables_dir)


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(get_table_path(tables_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, converting timestamps to Unix epoch seconds."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in arrow_table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual_rows = rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, statement: str, tables_dir: str) -> None:
    expected = run_sql(statement, tables_dir)
    assert df.columns == expected.column_names
    assert_rows(df, rows(expected))


temporary_settings = overridden

# Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_plan_metrics(
    df: DataFrame, operator_pattern: str, metric_name: str
) -> list[int]:
    """Execute a DataFrame and return a metric for each final-plan operator whose name matches the pattern."""

    def collect_subtree_metrics(node) -> list[int]:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return collect_subtree_metrics(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        node_metrics = (
            [node.metrics().apply(metric_name).value()]
            if re.fullmatch(operator_pattern, name)
            else []
        )
        children = node.children()
        return node_metrics + [
            value
            for i in range(children.size())
            for value in collect_subtree_metrics(children.apply(i))
        ]

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return collect_subtree_metrics(execution.executedPlan())


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop joins, row-at-a-time Python UDFs or unpartitioned windows."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )


def squared_distances(points, centroids) -> np.ndarray:
    """Return the squared Euclidean distance matrix, with one row per point and one column per centroid."""
    return ((np.asarray(points)[:, None] - np.asarray(centroids)[None]) ** 2).sum(
        axis=2
    )


def assert_clusters_converged(points, cluster_ids, centroids) -> None:
    """Assert that each point is assigned to its nearest centroid and another iteration would cut cost by at most 5%."""
    points, cluster_ids = np.asarray(points), np.asarray(cluster_ids)
    costs = ((points - centroids) ** 2).sum(axis=1)
    assert np.allclose(
        costs, squared_distances(points, np.unique(centroids, axis=0)).min(axis=1)
    )
    updated_centroids = [
        points[cluster_ids == cluster_id].mean(axis=0)
        for cluster_id in set(cluster_ids)
    ]
    assert (
        squared_distances(points, updated_centroids).min(axis=1).sum()
        >= 0.95 * costs.sum()
    )
