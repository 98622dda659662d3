"""Shared vector search utilities: input validation and running query blocks against shards."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snagmine.operators.numbering import top_per_group

# Each task processes one shard and about this many queries.
QUERY_BLOCK_SIZE = 16_384
MAX_TASKS = 100_000


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return F.forall(vector, lambda component: F.abs(component) < float("inf"))


def deduplicate_by_id(vectors: DataFrame, id_col: str) -> DataFrame:
    """Return one ``(<id_col>, embedding)`` row per non-null id, keeping the embedding that sorts first."""
    return (
        vectors.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min("embedding").alias("embedding"))
    )


def hash_partition_id(id_col: str, n_partitions: int) -> Column:
    """Assign a partition by hashing the id, so that identical vectors do not cause skew."""
    return F.pmod(F.xxhash64(id_col), F.lit(n_partitions)).cast("int")


def count_partitions(n_rows: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed at about `rows_per_partition` rows each, with a minimum of one."""
    return max(1, -(-n_rows // rows_per_partition))


def group_by_partition(
    df: DataFrame, partition_col: str, n_partitions: int
) -> GroupedData:
    """Group by partition id, avoiding hash collisions and coalescing because groups are small but expensive."""
    return df.repartitionById(min(n_partitions, MAX_TASKS), partition_col).groupBy(
        partition_col
    )


def as_matrices(*columns: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """Convert each vector column to a matrix, zero-padding to the longest vector across all columns."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    positions = np.arange(max(length.max(initial=0) for length in lengths))
    matrices = [np.zeros((len(column), len(positions)), dtype) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[positions < length[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices


def search_shards(
    shards: DataFrame,
    n_shards: int,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
    *,
    k: int,
    score_type: str,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Search every shard and return the top `k` results per query as ``(query_id, rank, vec_id, score)``.

    `search` runs once per tile (one shard and one query block) and returns query ids, vector ids and scores.
    Each task's results are limited to `k` per query before they are merged.
    """
    n_blocks = count_partitions(queries.count(), query_block)
    schema = StructType.fromDDL(f"query_id bigint, vec_id bigint, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            pa.table(search(shard, block), schema=arrow_schema)
            if len(shard) and len(block)
            else arrow_schema.empty_table()
        )

    def explode_range(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

    def group_by_tile(df: DataFrame) -> GroupedData:
        with_tile_id = df.withColumn("tile", F.col("shard") * n_blocks + F.col("block"))
        return group_by_partition(with_tile_id, "tile", n_shards * n_blocks)

    query_rows = queries.select(
        "query_id",
        F.col("embedding").alias("query"),
        hash_partition_id("query_id", n_blocks).alias("block"),
    )
    shard_rows = shards.withColumn("block", explode_range(n_blocks))
    query_rows = query_rows.withColumn("shard", explode_range(n_shards))
    tiles = group_by_tile(shard_rows).cogroup(group_by_tile(query_rows))
    candidates = tiles.applyInArrow(search_tile, schema)
    top_k = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
