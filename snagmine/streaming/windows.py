"""Counts over a five-minute window that slides every ten seconds, using the sender's timestamp as event time."""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snagmine.functions.text import raw_words
from snagmine.operators.bayes import NaiveBayes
from snagmine.operators.messages import LATE_AFTER, parse_bug_messages, message_corpus
from snagmine.session import overridden
from snagmine.streaming.sink import BatchTable, Transform, start_parquet_sink

WINDOW_SECONDS = 300
SLIDE_SECONDS = 10
# Windows are aggregated per key and hour to spread a hot key's history across tasks.
BLOCK_SECONDS = 3600
# Larger than the difference in seconds between any two timestamps.
UNBOUNDED_SECONDS = 10**14

WORD_COUNTS_SCHEMA = (
    "window_start timestamp, window_end timestamp, word string, n bigint"
)
# Spark's watermark starts at the Unix epoch and would drop older events, so shift times forward before windowing.
CLOCK_SHIFT = timedelta(days=720_000)
OPEN_WINDOW_SETTINGS = {
    # With a single stateful operator, Spark filters late events by the last batch's watermark, not the one before.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # A backlog creates more window state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


@dataclass(frozen=True)
class Period:
    """A range of window start times, from `since` (inclusive) to `until` (exclusive). None means unbounded."""

    since: datetime | None = None
    until: datetime | None = None

    def holds(self, epoch_seconds: Column, end_padding: int = 0) -> Column:
        """Check whether `epoch_seconds` is within the period, with its end extended by `end_padding` seconds."""
        within_lower_bound = (
            epoch_seconds >= math.ceil(self.since.timestamp())
            if self.since
            else F.lit(True)
        )
        within_upper_bound = (
            epoch_seconds < math.ceil(self.until.timestamp()) + end_padding
            if self.until
            else F.lit(True)
        )
        return within_lower_bound & within_upper_bound


ALL_TIME = Period()


def _filter_timestamped(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("sent_at").isNotNull())


def _extract_timestamped_words(messages: DataFrame) -> DataFrame:
    return parse_bug_messages(_filter_timestamped(messages)).select(
        "sent_at", F.explode(raw_words(F.col("what"))).alias("word")
    )


def _build_sliding_counts_table(
    spark: SparkSession,
    folder: str,
    key: str,
    key_type: str,
    extract_events: Transform,
    period: Period,
) -> BatchTable:
    """Build a table that counts the rows from `extract_events` per sliding window and `key`.

    Each event belongs to thirty windows but only one ten-second pane. Only pane counts are stored, and they
    are aggregated into windows on read. A late message simply adds to an older pane.

    All panes are stored, but the result includes only the windows in `period`. The pane range filter is pushed down
    to the scan, so the last hour can be read without aggregating the stream's full history.
    """

    def count_panes(batch: DataFrame) -> DataFrame:
        pane = F.window("sent_at", f"{SLIDE_SECONDS} seconds")
        counts = extract_events(batch).groupBy(pane, key).agg(F.count("*").alias("n"))
        return counts.select(F.unix_seconds("window.start").alias("pane"), key, "n")

    def aggregate_windows(panes: DataFrame) -> DataFrame:
        first_start = F.col("pane") - (WINDOW_SECONDS - SLIDE_SECONDS)
        last_start = F.col("pane")
        blocks = F.array_distinct(
            F.array(
                *(
                    start - F.pmod(start, BLOCK_SECONDS)
                    for start in (first_start, last_start)
                )
            )
        )
        entry_delta = F.struct(F.greatest(first_start, "block").alias("since"), "n")
        exit_time = F.least(last_start + SLIDE_SECONDS, F.col("block") + BLOCK_SECONDS)
        exit_delta = F.struct(exit_time.alias("since"), (-F.col("n")).alias("n"))
        period_panes = panes.filter(
            period.holds(F.col("pane"), WINDOW_SECONDS - SLIDE_SECONDS)
        )
        partitioned_panes = period_panes.withColumn(
            "block", F.explode(blocks)
        ).repartition(key, "block")
        deltas = partitioned_panes.select(
            key, "block", F.inline(F.array(entry_delta, exit_delta))
        )
        # A count changes only when a pane enters or leaves the window. The 30x explode runs after the running sum
        # of these deltas, so the exploded rows are neither shuffled nor held in memory.
        window_spec = Window.partitionBy(key, "block").orderBy("since")
        running_count = F.sum("n").over(
            window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        intervals = deltas.select(
            key,
            "since",
            F.lead("since").over(window_spec).alias("until"),
            running_count.alias("n"),
        )
        nonempty_intervals = intervals.filter(
            (F.col("n") > 0) & (F.col("since") < F.col("until"))
        )
        window_starts = F.sequence(
            "since", F.col("until") - SLIDE_SECONDS, F.lit(SLIDE_SECONDS)
        )
        windows = nonempty_intervals.withColumn(
            "start", F.explode(window_starts)
        ).filter(period.holds(F.col("start")))
        return windows.select(
            F.timestamp_seconds("start").alias("window_start"),
            F.timestamp_seconds(F.col("start") + WINDOW_SECONDS).alias("window_end"),
            key,
            "n",
        )

    return BatchTable(
        spark,
        folder,
        f"pane bigint, {key} {key_type}, n bigint",
        count_panes,
        aggregate_windows,
    )


def word_counts(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> BatchTable:
    """Build a table of raw word counts, ``(window_start, window_end, word, n)``. Late data is never dropped."""
    return _build_sliding_counts_table(
        spark, folder, "word", "string", _extract_timestamped_words, period
    )


def class_counts(
    spark: SparkSession,
    folder: str,
    model: NaiveBayes,
    dictionary: DataFrame,
    period: Period = ALL_TIME,
) -> BatchTable:
    """Build a table of class counts, ``(window_start, window_end, predicted, n)``. Late data is never dropped."""

    def classify_batch(batch: DataFrame) -> DataFrame:
        return model.classify(
            message_corpus(_filter_timestamped(batch), dictionary)
        ).filter(F.col("predicted").isNotNull())

    return _build_sliding_counts_table(
        spark, folder, "predicted", model.label_type, classify_batch, period
    )


def find_peak_windows(counts: DataFrame, key: str) -> DataFrame:
    """Return each key's highest-count window as ``(<key>, window_start, window_end, n)``. Ties go to the earliest."""
    # Encoding both criteria in one number lets a task keep one row per key. A struct or rank would sort all windows.
    sort_key = F.col("n").cast("decimal(19, 0)") * UNBOUNDED_SECONDS - F.unix_seconds(
        "window_start"
    )
    bounds = (
        F.max_by(bound, "_merit").alias(bound)
        for bound in ("window_start", "window_end")
    )
    return (
        counts.withColumn("_merit", sort_key)
        .groupBy(key)
        .agg(*bounds, F.max("n").alias("n"))
    )


def publish_closed_word_counts(
    messages: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    max_delay: timedelta = LATE_AFTER,
    live: bool = False,
) -> StreamingQuery:
    """Append each window's word counts to `output_dir` once, when it closes, for consumers that cannot handle updates.

    A window closes after a batch contains a word whose event time is at least `max_delay` past the window's end.
    Messages in later batches count only toward windows that are still open, and only those are in the state store.
    """
    shift_micros = F.lit(CLOCK_SHIFT // timedelta(microseconds=1))
    words = _extract_timestamped_words(messages).withColumn(
        "sent_at", F.timestamp_micros(F.unix_micros("sent_at") + shift_micros)
    )
    watermarked = words.withWatermark(
        "sent_at", f"{max_delay // timedelta(milliseconds=1)} milliseconds"
    )
    grouped = watermarked.groupBy(
        F.window("sent_at", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"),
        "word",
    )
    bounds = (
        F.timestamp_micros(F.unix_micros(bound) - shift_micros)
        for bound in ("window.start", "window.end")
    )
    counts = (
        grouped.count()
        .select(*bounds, "word", "count")
        .toDF("window_start", "window_end", "word", "n")
    )
    with overridden(messages.sparkSession, OPEN_WINDOW_SETTINGS):
        return start_parquet_sink(counts, output_dir, checkpoint_dir, live)


def read_closed_word_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the window counts committed by `publish_closed_word_counts`."""
    return spark.read.schema(WORD_COUNTS_SCHEMA).parquet(output_dir)
