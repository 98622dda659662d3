"""Parse incoming bug messages and summarize their offsets and lateness."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snagmine.operators.corpus import clean_texts
from snagmine.schemas import MESSAGE_KEY
from snagmine.sources.records import VALID, parse_records

BUG_TOPIC = "bugs"
LATE_AFTER = timedelta(minutes=5)
# Topic partitions are processed in blocks of 2^16 offsets.
OFFSET_BLOCK_BITS = 16


def filter_by_topic(messages: DataFrame, topic: str = BUG_TOPIC) -> DataFrame:
    """Return ``(msg_partition, msg_offset, sent_at, msg_value)`` for the messages in `topic`."""
    return messages.filter(F.col("topic") == topic).select(
        *MESSAGE_KEY, "sent_at", "msg_value"
    )


def parse_bug_messages(messages: DataFrame) -> DataFrame:
    """Parse ``id``, ``changed_at`` and ``what`` from each message, keeping only valid description records."""
    parsed = parse_records(messages, F.col("msg_value"), is_report=F.lit(False))
    valid = parsed.filter(F.col("outcome") == VALID)
    return valid.select(
        *MESSAGE_KEY, "id", "sent_at", F.col("time").alias("changed_at"), "what"
    )


def message_corpus(messages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(msg_partition, msg_offset, id, sent_at, terms)``, using the same text cleaning as resolved bugs."""
    cleaned = clean_texts(
        parse_bug_messages(messages), F.col("what"), dictionary, MESSAGE_KEY
    )
    return cleaned.select(*MESSAGE_KEY, "id", "sent_at", "terms")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the offset range (end exclusive) and message count for each partition."""
    return messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.count("*").alias("n_messages"),
    )


def message_delays(
    messages: DataFrame, block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Compute ``delay_us``: how far each message's timestamp lags the running maximum in its partition.

    A topic has few partitions, so a window per partition would limit parallelism. The running maximum is
    instead computed within blocks of offsets and combined with the maximum of all preceding blocks.
    """
    block_key = ["msg_partition", "block"]
    timestamps = messages.select(
        *MESSAGE_KEY,
        F.shiftright("msg_offset", block_bits).alias("block"),
        F.unix_micros("sent_at").alias("time")
    )
    preceding_window = (
        Window.partitionBy("msg_partition")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = (
        timestamps.groupBy(*block_key)
        .agg(F.max("time").alias("latest"))
        .select(*block_key, F.max("latest").over(preceding_window).alias("carried"))
    )
    block_window = Window.partitionBy(*block_key).orderBy("msg_offset")
    delay = F.greatest("carried", F.max("time").over(block_window)) - F.col("time")
    return timestamps.join(preceding_max, block_key).select(
        *MESSAGE_KEY, delay.alias("delay_us")
    )


def summarize_lateness(
    delays: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Per partition, count messages that lack a timestamp, are out of order or are late, and report the max delay."""
    delay = F.col("delay_us")
    return delays.groupBy("msg_partition").agg(
        F.count("*").alias("n_messages"),
        F.count_if(delay.isNull()).alias("n_untimed"),
        F.count_if(delay > 0).alias("n_out_of_order"),
        F.count_if(delay > late_after // timedelta(microseconds=1)).alias("n_late"),
        F.max(delay).alias("max_delay_us"),
    )
