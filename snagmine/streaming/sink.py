"""Write a stream to Parquet tables with exactly-once semantics, including across restarts.

Spark's checkpoint determines the contents of each micro-batch, and a batch replayed after a restart keeps its ID.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from snagmine.folders import exists
from snagmine.scratch import create_local_df, materialize, scratch_scope
from snagmine.sources.stored import VersionedTable
from snagmine.sources.tables import conform_to_schema

BATCH_INTERVAL = "10 seconds"

Transform = Callable[[DataFrame], DataFrame]


class CheckpointMismatchError(ValueError):
    """Raised when a table was not written by the stream whose checkpoint is in use."""

    def __init__(self, batch_id: int):
        super().__init__(
            f"The checkpoint is at batch {batch_id} but the table is not; they do not belong together"
        )


@dataclass(frozen=True)
class BatchTable:
    """A plain Parquet table partitioned by ``batch_id``.

    `contribute` transforms a batch of messages into rows of `schema`. These overwrite the batch's partition, so
    replays are idempotent. `present` transforms all stored rows into the result. If it merges partial aggregates, the
    cost of a batch scales with the batch size rather than the table size, and late messages are never dropped.
    """

    spark: SparkSession
    folder: str
    schema: str
    contribute: Transform
    present: Transform | None = None

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        is_contiguous = batch_id == 0 or exists(
            self.spark, self._partition(batch_id - 1)
        )
        if not is_contiguous or exists(self.spark, self._partition(batch_id + 1)):
            raise CheckpointMismatchError(batch_id)
        conform_to_schema(self.contribute(batch), self.schema).write.parquet(
            self._partition(batch_id), mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Return the stored rows with their ``batch_id``."""
        schema = f"{self.schema}, batch_id bigint"
        if not exists(self.spark, self.folder):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.folder)

    def result(self) -> DataFrame:
        """Return the result for all batches processed so far."""
        df = self.read().drop("batch_id")
        return self.present(df) if self.present else df

    def _partition(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"


@dataclass(frozen=True)
class StateTable:
    """A model or summary replaced on every batch. `update` maps the previous state and the batch to the next state."""

    stored: VersionedTable
    update: Callable[[DataFrame, DataFrame], DataFrame]
    present: Transform

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if self.stored.version == batch_id:
            self.stored.replace(self.update(self.stored.read(), batch))
        elif self.stored.version != batch_id + 1:
            raise CheckpointMismatchError(batch_id)

    def result(self) -> DataFrame:
        """Return the result for all batches processed so far."""
        return self.present(self.stored.read())


StreamTable = BatchTable | StateTable


def start_query(
    writer: DataStreamWriter, checkpoint_dir: str, live: bool
) -> StreamingQuery:
    """Start a query that triggers every ten seconds if `live`, and otherwise processes the available data and stops."""
    triggered_writer = (
        writer.trigger(processingTime=BATCH_INTERVAL)
        if live
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_dir).start()


def start_parquet_sink(
    df: DataFrame, output_dir: str, checkpoint_dir: str, live: bool = False
) -> StreamingQuery:
    """Write a stream using Spark's built-in Parquet sink."""
    return start_query(
        df.writeStream.format("parquet").option("path", output_dir),
        checkpoint_dir,
        live,
    )


def start(
    messages: DataFrame, *tables: StreamTable, checkpoint_dir: str, live: bool = False
) -> StreamingQuery:
    """Start writing a message stream to the tables, resuming from the checkpoint."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            shared_batch = materialize(batch) if len(tables) > 1 else batch
            for table in tables:
                table.absorb(shared_batch, batch_id)

    return start_query(
        messages.writeStream.foreachBatch(process_batch), checkpoint_dir, live
    )


def process_available_messages(
    messages: DataFrame, table: StreamTable, checkpoint_dir: str
) -> DataFrame:
    """Process all available messages and return the table's result."""
    start(messages, table, checkpoint_dir=checkpoint_dir).awaitTermination()
    return table.result()
