"""Ingest messages: archive them, track their offsets, clean them, and upsert bug descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snagmine.folders import is_committed
from snagmine.operators.history import first_values
from snagmine.operators.messages import (
    parse_bug_messages,
    message_corpus,
    offset_ranges,
)
from snagmine.sources.tables import read_output, write_output
from snagmine.streaming.sink import BatchTable, start_parquet_sink
from snagmine.streaming.source import read_topic_stream

ARCHIVE_SCHEMA = (
    "msg_partition int, msg_offset bigint, sent_at timestamp, msg_value string"
)
OFFSET_LEDGER_SCHEMA = (
    "msg_partition int, from_offset bigint, until_offset bigint, n_messages bigint"
)
CLEANED_BUGS_SCHEMA = "msg_partition int, msg_offset bigint, id bigint, sent_at timestamp, terms array<string>"
DESCRIPTIONS_SCHEMA = "id bigint, changed_at bigint, what string"


def archive_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    live: bool = False,
    **options,
) -> StreamingQuery:
    """Copy every message of a topic to a Parquet directory exactly once, regardless of its payload."""
    return start_parquet_sink(
        read_topic_stream(spark, source, topic, **options),
        output_dir,
        checkpoint_dir,
        live,
    )


def read_archive(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the messages committed by `archive_topic`."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(output_dir)


def build_offset_ledger_table(spark: SparkSession, folder: str) -> BatchTable:
    """Build a table of offset ranges per batch and partition. Its result is each partition's total consumed range."""

    def aggregate_offsets(ranges: DataFrame) -> DataFrame:
        from_offset = F.min("from_offset")
        until_offset = F.max("until_offset")
        n_messages = F.sum("n_messages")
        return ranges.groupBy("msg_partition").agg(
            from_offset.alias("from_offset"),
            until_offset.alias("until_offset"),
            n_messages.alias("n_messages"),
            (until_offset - from_offset - n_messages).alias("n_skipped"),
        )

    return BatchTable(
        spark, folder, OFFSET_LEDGER_SCHEMA, offset_ranges, aggregate_offsets
    )


def build_cleaned_bugs_table(
    spark: SparkSession, folder: str, dictionary: DataFrame
) -> BatchTable:
    """Build a table of each incoming bug's technical terms, skipping messages with a malformed payload."""
    return BatchTable(
        spark,
        folder,
        CLEANED_BUGS_SCHEMA,
        lambda batch: message_corpus(batch, dictionary),
    )


def build_first_descriptions_table(
    spark: SparkSession, folder: str, history: DataFrame
) -> BatchTable:
    """Build a table of each bug's first description.

    Descriptions from `history` are stored in ``initial`` and streamed ones in ``arrived``. They are merged on read,
    keeping the earliest per bug, so out-of-order and duplicate messages do not affect the result.
    """

    def get_earliest_descriptions(descriptions: DataFrame) -> DataFrame:
        return first_values(descriptions, ["id"])

    def merge_with_initial(updates: DataFrame) -> DataFrame:
        return get_earliest_descriptions(
            updates.unionByName(read_output(spark, folder, "initial"))
        )

    if not is_committed(spark, f"{folder}/initial"):
        write_output(
            get_earliest_descriptions(history.filter(F.col("attr") == "short_desc")),
            folder,
            "initial",
        )
    return BatchTable(
        spark,
        f"{folder}/arrived",
        DESCRIPTIONS_SCHEMA,
        lambda batch: get_earliest_descriptions(parse_bug_messages(batch)),
        merge_with_initial,
    )
