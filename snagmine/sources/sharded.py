"""Hash-partition a large table for streams that look up only a few keys per micro-batch."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.operators.lookup import lookup_join, stored_bytes
from snagmine.scratch import materialize

# Target shard size, and a cap on the shard count so that listing overhead does not outweigh the pruning benefit.
SHARD_BYTES, MAX_SHARDS = 4 << 20, 1 << 15


@dataclass(frozen=True)
class ShardedTable:
    """A Parquet table partitioned by a hash of `key`, so that key lookups benefit from partition pruning."""

    rows: DataFrame
    key: str
    n_shards: int

    @classmethod
    def of(cls, df: DataFrame, key: str, shard_bytes: int = SHARD_BYTES) -> Self:
        """Write a sharded copy of a stored table to the shared directory. A table that fits one shard is used as is."""
        n_shards = min(math.ceil(stored_bytes(df) / shard_bytes), MAX_SHARDS)
        if n_shards <= 1:
            return cls(df, key, 1)
        sharded_df = df.withColumn(
            "shard", _compute_shard_id(key, n_shards)
        ).repartition("shard")
        return cls(materialize(sharded_df, partition_by="shard"), key, n_shards)

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the materialized `keys_df`. At most one shard is read per key."""
        df = self.rows
        if self.n_shards > 1:
            shard_ids = [
                shard_id
                for (shard_id,) in keys_df.select(
                    _compute_shard_id(self.key, self.n_shards)
                )
                .distinct()
                .collect()
            ]
            df = df.filter(F.col("shard").isin(shard_ids)).drop("shard")
        return lookup_join(df, keys_df, self.key, "left_semi")


def _compute_shard_id(key: str, n_shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_shards)).cast("int")
