"""Materialize intermediate tables in the cluster's shared directory.

A result that several steps read is written once as Parquet under ``spark.checkpoint.dir``. Unlike a
cache, it survives executor loss, truncates the lineage, allows column pruning downstream, and has a
known size for broadcast join decisions.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snagmine.folders import ManagedFolder

log = logging.getLogger(__name__)

_current_scratch_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snagmine-"))
    return sc.getCheckpointDir()


def _make_unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Return a unique default output directory for a job. It persists after the session ends."""
    path = _make_unique_path(get_shared_dir(spark), job)
    log.info("Outputs go to %s", path)
    return path


@cache
def _get_app_scratch_dir(spark: SparkSession, parent: str) -> ManagedFolder:
    scratch_dir = ManagedFolder(spark, _make_unique_path(parent, "scratch"))
    scratch_dir.remove_on_exit()
    return scratch_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up with the enclosing `scratch_scope` or, without one, at application exit."""
    scratch_dir = _current_scratch_scope.get() or _get_app_scratch_dir(
        spark, get_shared_dir(spark)
    )
    return _make_unique_path(scratch_dir.path, "table")


def _written(frame: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, *, partition_by: str | None = None) -> DataFrame:
    """Eagerly write a DataFrame to a path from `new_scratch_path` and return a scan of the result."""
    return _written(frame, new_scratch_path(frame.sparkSession), partition_by)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete any intermediate tables it materialized."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _written(compute(), path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in the block on exit. Use for jobs or batches that write their own output."""
    scratch_dir = ManagedFolder(
        spark, _make_unique_path(get_shared_dir(spark), "scratch")
    )
    token = _current_scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _current_scratch_scope.reset(token)
        scratch_dir.remove()


class RollingCheckpointer:
    """Checkpoints each iteration's result, deleting the previous checkpoint once the next is written."""

    def __init__(self):
        self._held: ManagedFolder | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        checkpoint_dir = ManagedFolder(
            frame.sparkSession, new_scratch_path(frame.sparkSession)
        )
        checkpointed_df = _written(frame, f"{checkpoint_dir.path}/rows")
        if self._held:
            self._held.remove()
        self._held = checkpoint_dir
        return checkpointed_df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of model parameters) that has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
