"""Streaming source for the topic of incoming bugs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.folders import is_file
from snagmine.operators.messages import BUG_TOPIC, filter_by_topic
from snagmine.schemas import MESSAGES_SCHEMA

KAFKA_SCHEME = "kafka://"
# Process a backlog in bounded batches so that an interruption loses little work, and split a hot partition
# across several tasks.
KAFKA_OPTIONS = {
    "startingOffsets": "earliest",
    "maxOffsetsPerTrigger": 500_000_000,
    "maxRecordsPerPartition": 250_000,
}
FILE_OPTIONS = {"maxFilesPerTrigger": 2000}


def read_topic_stream(
    spark: SparkSession, source: str, topic: str = BUG_TOPIC, **options
) -> DataFrame:
    """Stream one topic from its earliest offset, as ``(msg_partition, msg_offset, sent_at, msg_value)``.

    `source` is either ``kafka://<bootstrap servers>``, which requires Spark's Kafka connector, or the path of a Parquet
    message log: a single file or an optionally partitioned directory. `options` are passed to Spark's reader.
    """
    if source.startswith(KAFKA_SCHEME):
        connection_options = {
            "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
            "subscribe": topic,
        }
        messages = from_kafka(
            spark.readStream.load(
                format="kafka", **(KAFKA_OPTIONS | connection_options | options)
            )
        )
    else:
        # The file source accepts a single file only as a glob pattern, but a glob prevents partition discovery.
        parent, separator, name = source.rpartition("/")
        path = f"{parent}{separator}{{{name}}}" if is_file(spark, source) else source
        messages = spark.readStream.load(
            path, "parquet", MESSAGES_SCHEMA, **(FILE_OPTIONS | options)
        )
    return filter_by_topic(messages, topic)


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the message log schema, and decode the value as UTF-8."""
    return records.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("msg_value"),
    )
