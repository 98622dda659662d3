"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

import json
import random
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from snagmine import cli, schemas
from snagmine.operators.topics import TopicModel
from snagmine.operators.vocabulary import count_terms
from snagmine.plans.classification import train_classifier
from snagmine.plans.inputs import Tracker
from snagmine.queries import arrivals_sql
from snagmine.scratch import create_local_df, materialize
from snagmine.sources.sharded import SHARD_BYTES
from snagmine.sources.tables import read_table
from snagmine.streaming import intake, sink, tagging, terms, topics, windows
from snagmine.streaming.source import from_kafka, read_topic_stream
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_plan_metrics,
    rows,
    temporary_settings,
    write_parquet,
)
from tests.trackers import make_messy_tracker

STANDALONE_QUERIES = (
    "STREAM_ARCHIVE",
    "STREAM_CLOSED_WORD_COUNTS",
    "STREAM_WORD_PEAKS",
)
EXACT_TABLES = [
    name
    for name in vars(arrivals_sql)
    if name.startswith("STREAM_") and name not in STANDALONE_QUERIES
]


class MessageLog:
    """A file-based streaming source that tests append to, one Parquet file of messages at a time."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.path = base_dir / "log"
        self.checkpoint = str(base_dir / "checkpoint")
        self.path.mkdir()
        self.n_sent = 0

    def add(self, messages: list[tuple]) -> None:
        write_parquet(
            self.path / f"{self.n_sent:06d}.parquet", messages, schemas.MESSAGES_SCHEMA
        )
        self.n_sent += len(messages)

    def send(self, *descriptions: str, second: int = 0) -> None:
        sent_at = datetime.fromtimestamp(second, UTC)
        entries = enumerate(descriptions, self.n_sent)
        self.add(
            [
                (
                    offset,
                    0,
                    "bugs",
                    sent_at,
                    None,
                    json.dumps({"id": offset, "what": text}),
                )
                for offset, text in entries
            ]
        )

    def stream(self):
        return read_topic_stream(self.spark, str(self.path), maxFilesPerTrigger=1)

    def drain(self, *tables: sink.StreamTable) -> None:
        sink.start(
            self.stream(), *tables, checkpoint_dir=self.checkpoint
        ).awaitTermination()


@pytest.fixture
def log(spark, tmp_path) -> MessageLog:
    return MessageLog(spark, tmp_path)


@pytest.fixture
def no_words(spark):
    return create_local_df(spark, [], schemas.WORDS_SCHEMA)


@pytest.fixture(scope="module")
def survivors(spark, messy_tables, tmp_path_factory) -> dict[str, sink.BatchTable]:
    """Return the tables after three out-of-order batches, crashing between the second's write and checkpoint."""
    base_dir = tmp_path_factory.mktemp("survivors")
    tracker = Tracker.from_tables(spark, messy_tables)
    dictionary = tracker.dictionary
    templates = read_table(spark, messy_tables, "bug_templates")
    model = train_classifier(
        tracker,
        read_table(spark, messy_tables, "bug_labels"),
        "problem_class",
        f"{base_dir}/model",
    )
    vocabulary = materialize(count_terms(tracker.bags()))

    def open_tables() -> dict[str, sink.BatchTable]:
        return {
            "STREAM_OFFSET_RANGES": intake.build_offset_ledger_table(
                spark, f"{base_dir}/offsets"
            ),
            "STREAM_CORPUS": intake.build_cleaned_bugs_table(
                spark, f"{base_dir}/corpus", dictionary
            ),
            "STREAM_MERGE_DESCRIPTIONS": intake.build_first_descriptions_table(
                spark, f"{base_dir}/firsts", tracker.history
            ),
            "STREAM_WORD_COUNTS": windows.word_counts(spark, f"{base_dir}/words"),
            "STREAM_CLASS_COUNTS": windows.class_counts(
                spark, f"{base_dir}/classes", model, dictionary
            ),
            "STREAM_CLASSIFY": tagging.predictions(
                spark, f"{base_dir}/predictions", model, dictionary
            ),
            "STREAM_BEST_TEMPLATE": tagging.build_template_tags_table(
                spark, f"{base_dir}/tags", templates, dictionary
            ),
            "STREAM_UNSEEN_TERMS": terms.unseen_terms(
                spark, f"{base_dir}/unseen", vocabulary, dictionary
            ),
        }

    def simulate_crash(_):
        raise OSError("power cut")

    messages = make_messy_tracker()["bug_messages"]
    random.Random(10).shuffle(messages)
    log = MessageLog(spark, base_dir)
    fault_injection_table = intake.build_offset_ledger_table(
        spark, f"{base_dir}/tripwire"
    )
    log.add(messages[0::3])
    log.drain(*open_tables().values(), fault_injection_table)
    log.add(messages[1::3])
    with pytest.raises(StreamingQueryException, match="power cut"):
        log.drain(
            *open_tables().values(),
            replace(fault_injection_table, contribute=simulate_crash),
        )
    log.add(messages[2::3])
    log.drain(*open_tables().values())
    return open_tables()


@pytest.mark.parametrize("name", EXACT_TABLES)
def test_tables_match_reference_sql_after_crash_recovery(survivors, messy_tables, name):
    assert sorted(path.name for path in Path(survivors[name].folder).iterdir()) == [
        f"batch_id={n}" for n in range(3)
    ]
    assert_matches_sql(
        survivors[name].result(), getattr(arrivals_sql, name), messy_tables
    )


def test_offset_ledger_has_one_row_per_batch_and_partition(spark, log, tmp_path):
    ledger = intake.build_offset_ledger_table(spark, f"{tmp_path}/offsets")
    for batch in (["a", "b"], ["c"]):
        log.send(*batch)
        log.drain(ledger)
    log.drain(ledger)
    assert (
        rows(spark.read.parquet(ledger.folder))
        == rows(ledger.read())
        == [(0, 0, 2, 2, 0), (0, 2, 3, 1, 1)]
    )


def test_table_rejects_checkpoint_from_another_stream(spark, log, tmp_path):
    log.send("a")
    log.drain(intake.build_offset_ledger_table(spark, f"{tmp_path}/first"))
    log.send("b")
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        log.drain(intake.build_offset_ledger_table(spark, f"{tmp_path}/second"))
    assert not (tmp_path / "second").exists()

    first_table = intake.build_offset_ledger_table(spark, f"{tmp_path}/first")
    log.drain(first_table)
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        sink.process_available_messages(
            read_topic_stream(spark, str(log.path)), first_table, f"{tmp_path}/fresh"
        )
    assert rows(first_table.result()) == [(0, 0, 2, 2, 0)]


def test_failed_batch_exposes_no_partial_output_and_is_replayed_once(
    spark, log, no_words, tmp_path
):
    def open_tables() -> tuple[sink.StateTable, sink.BatchTable]:
        return terms.build_heavy_hitters_table(
            spark, f"{tmp_path}/top", no_words
        ), windows.word_counts(spark, f"{tmp_path}/words")

    def fail_mid_batch(batch_df):
        return (
            word_counts.contribute(batch_df)
            .repartition(4)
            .filter(F.assert_true(F.col("word") != "late").isNull())
        )

    log.send("soon", second=5000)
    log.drain(*open_tables())
    log.send("soon late", second=0)
    heavy_hitters, word_counts = open_tables()
    with pytest.raises(StreamingQueryException, match="is not true"):
        log.drain(heavy_hitters, replace(word_counts, contribute=fail_mid_batch))
    assert rows(word_counts.result().groupBy("word").sum("n")) == [("soon", 30)]

    heavy_hitters, word_counts = open_tables()
    log.drain(heavy_hitters, word_counts)
    assert rows(word_counts.result().groupBy("word").sum("n")) == [
        ("late", 30),
        ("soon", 60),
    ]
    assert rows(heavy_hitters.result()) == [("late", 1, 3), ("soon", 2, 3)]


def test_archive_resumes_in_live_mode_without_duplicates(spark, log, tmp_path):
    def start_archive(live: bool):
        return intake.archive_topic(
            spark, str(log.path), "bugs", f"{tmp_path}/out", log.checkpoint, live=live
        )

    log.add(
        [
            (5, 0, "bugs", None, b"key", None),
            (5, 0, "builds", None, None, "other topic"),
        ]
    )
    start_archive(live=False).awaitTermination()
    log.add([(9, 0, "bugs", None, None, "not json")])
    query = start_archive(live=True)
    while not query.lastProgress:
        assert not query.awaitTermination(0.2)
    query.stop()
    start_archive(live=False).awaitTermination()
    assert rows(intake.read_archive(spark, f"{tmp_path}/out")) == [
        (0, 5, None, None),
        (0, 9, None, "not json"),
    ]


def test_heavy_hitters_meet_error_bounds_with_limited_counters(
    spark, log, no_words, tmp_path
):
    rng = random.Random(11)
    min_share, counts = 0.05, Counter()
    for batch_id in range(3):
        words = [f"t{int(rng.paretovariate(0.6))}" for _ in range(2000)] + [
            f"burst{batch_id}"
        ] * 200 * batch_id
        counts.update(words)
        log.send(" ".join(words))
    table = terms.build_heavy_hitters_table(
        spark, f"{tmp_path}/counters", no_words, min_share
    )
    log.drain(table)

    total = counts.total()
    estimates = {term: (estimate, n) for term, estimate, n in rows(table.result())}
    assert table.stored.read().count() <= 4 / min_share + 1 < len(counts)
    assert (
        estimates.keys()
        >= {term for term, n in counts.items() if n >= min_share * total}
        >= {"t1", "burst2"}
    )
    for term, (estimate, n_total) in estimates.items():
        assert n_total == total
        assert (
            min_share / 2 * total
            <= estimate
            <= counts[term]
            <= estimate + min_share / 4 * total
        )


def test_period_filter_matches_full_history_and_is_pushed_down_to_pane_scan(
    spark, log, tmp_path
):
    for description, second in [
        ("old", -5),
        ("edge word", 3599),
        ("word", 3890),
        ("past", 3900),
    ]:
        log.send(description, second=second)
    table_dir = f"{tmp_path}/words"
    log.drain(windows.word_counts(spark, table_dir))

    def read_period(*bounds: float | None):
        period = windows.Period(
            *(
                None if bound is None else datetime.fromtimestamp(bound, UTC)
                for bound in bounds
            )
        )
        return (
            windows.word_counts(spark, table_dir, period)
            .result()
            .select(F.unix_seconds("window_start"), "word", "n")
        )

    all_rows = rows(read_period())
    assert rows(read_period(3590, 3610)) == [
        (3590, "edge", 1),
        (3590, "word", 1),
        (3600, "word", 1),
    ]
    assert rows(read_period(None, 0)) == [row for row in all_rows if row[1] == "old"]
    assert rows(read_period(3590.5, None)) == [
        row for row in all_rows if row[0] >= 3600
    ]
    assert rows(read_period(3600, 3600)) == []
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = read_period(3590, 3610)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(pane,3590), LessThan(pane,3900)" in plan


@pytest.fixture
def scattered_counts(spark, tmp_path):
    """Return 3 million windowed counts: 100 words occurring 1,000 times each, at most once per window."""
    panes = spark.range(100_000).selectExpr(
        "id DIV 100 * 310 AS pane", "string(id % 100) AS word", "1L AS n"
    )
    panes.write.parquet(f"{tmp_path}/words/batch_id=0")
    return windows.word_counts(spark, f"{tmp_path}/words").result()


def test_pane_aggregation_does_not_buffer_all_windows(scattered_counts):
    assert rows(scattered_counts.groupBy("n").count()) == [(1, 3_000_000)]
    assert (
        sum(collect_plan_metrics(scattered_counts, "Sort|HashAggregate", "peakMemory"))
        < 16 * 3_000_000
    )


def test_peak_detection_does_not_buffer_all_windows(scattered_counts):
    peaks = windows.find_peak_windows(scattered_counts, "word")
    assert_rows(peaks, [(str(word), -290, 10, 1) for word in range(100)])
    assert (
        sum(collect_plan_metrics(peaks, "Sort|HashAggregate", "peakMemory"))
        < 16 * 3_000_000
    )


def test_words_command_shows_peak_windows_within_period(spark, log, tmp_path, capsys):
    log.send("early early early crash", second=0)
    log.send("crash", "crash hang", second=7200)
    log.drain(windows.word_counts(spark, f"{tmp_path}/word_counts"))
    cli.main(
        [
            "words",
            "--output",
            str(tmp_path),
            "--since",
            "1970-01-01T02:58+01:00",
            "--until",
            "1970-01-02",
        ]
    )
    output_rows = [
        line.replace(" ", "").split("|")[1:-1]
        for line in capsys.readouterr().out.splitlines()
        if "1970" in line
    ]
    window = ["1970-01-0101:58:00", "1970-01-0102:03:00"]
    assert output_rows == [["crash", *window, "2"], ["hang", *window, "1"]]


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 100])
def test_incremental_topic_model_learns_new_terms(
    spark, log, no_words, tmp_path, shard_bytes
):
    counts = [("socket", 0, [9000.0, 0.0]), ("button", 1, [0.0, 9000.0])]
    model = TopicModel.of(
        create_local_df(
            spark, counts, "term string, term_id int, counts array<double>"
        ),
        2,
        2.0,
        1.5,
    )
    for batch in (["socket quic", "button hover", "LOUD"], ["quic h3"]):
        log.send(*batch)
        table = topics.build_incremental_topics_table(
            spark, f"{tmp_path}/topics", model, no_words, shard_bytes=shard_bytes
        )
        log.drain(table)

    result = materialize(table.result())
    assert_rows(
        result.groupBy("term").agg(
            F.max_by("topic", "weight"), F.count("initial_weight")
        ),
        [
            ("socket", 0, 2),
            ("quic", 0, 0),
            ("h3", 0, 0),
            ("button", 1, 2),
            ("hover", 1, 0),
        ],
    )
    assert_rows(result.groupBy("topic").sum("weight"), [(0, 1.0), (1, 1.0)])
    all_counts = table.stored.read().union(model.terms.select("term", "counts"))
    assert_rows(
        all_counts.select(F.explode("counts")).groupBy().sum(), [(18_000.0 + 6000.0,)]
    )


def test_cold_start_topic_model_separates_two_vocabularies(
    spark, log, no_words, tmp_path
):
    rng = random.Random(12)
    model = TopicModel.of(
        create_local_df(spark, [], "term string, term_id int, counts array<double>"),
        2,
        2.0,
        None,
    )
    table = topics.build_incremental_topics_table(
        spark, f"{tmp_path}/topics", model, no_words
    )
    for _ in range(3):
        log.send(
            *(
                " ".join(f"{theme}{rng.randrange(8)}" for _ in range(6))
                for theme in ["net", "gui"] * 20
            )
        )
    log.drain(table)
    dominant_topics = rows(
        table.result().groupBy("term").agg(F.max_by("topic", "weight"))
    )
    assert {(term[:3], topic) for term, topic in dominant_topics} in (
        {("net", 0), ("gui", 1)},
        {("net", 1), ("gui", 0)},
    )


def test_batch_writes_do_not_rewrite_files_of_other_batches(spark, tmp_path):
    table = sink.BatchTable(
        spark, f"{tmp_path}/ids", "id bigint", lambda batch_df: batch_df
    )
    assert rows(table.result()) == []
    written_files = set()
    for batch_id in range(12):
        for _ in range(2):
            table.absorb(
                spark.range(1000 * batch_id, 1000 * batch_id + 1000, numPartitions=1),
                batch_id,
            )
        assert written_files < (written_files := set(tmp_path.rglob("*.parquet")))
    assert len(written_files) == 12 and rows(table.result()) == list(zip(range(12_000)))


@pytest.mark.parametrize("folders", [[], ["topic", "msg_partition"]])
def test_flat_and_partitioned_logs_match_single_file_results(
    spark, messy_tables, tmp_path, folders
):
    messages = read_table(spark, messy_tables, "bug_messages")
    source_dir = f"{tmp_path}/log"
    for parity in (0, 1):
        messages.filter(F.col("msg_offset") % 2 == parity).write.parquet(
            source_dir, "append", folders
        )
        intake.archive_topic(
            spark, source_dir, "bugs", f"{tmp_path}/out", f"{tmp_path}/archived"
        ).awaitTermination()
        ledger = intake.build_offset_ledger_table(spark, f"{tmp_path}/ledger")
        offset_ranges = sink.process_available_messages(
            read_topic_stream(spark, source_dir), ledger, f"{tmp_path}/read"
        )
    assert_matches_sql(
        intake.read_archive(spark, f"{tmp_path}/out"),
        arrivals_sql.STREAM_ARCHIVE,
        messy_tables,
    )
    assert_matches_sql(offset_ranges, arrivals_sql.STREAM_OFFSET_RANGES, messy_tables)


@pytest.mark.parametrize("restarts, origin", [(True, 0), (False, -100_000)])
def test_closed_windows_are_emitted_once_and_ignore_late_data(
    spark, log, tmp_path, restarts, origin
):
    def publish() -> dict:
        query = windows.publish_closed_word_counts(
            log.stream(), f"{tmp_path}/out", log.checkpoint
        )
        query.awaitTermination()
        return query.lastProgress

    # The third message closes windows starting at or before 800, so the late fourth message counts only in later ones.
    for description, second in [
        ("word word", 1000),
        (" ", 9000),
        ("on", 1400),
        ("word", 1001),
        ("later", 2000),
    ]:
        log.send(description, second=origin + second)
        progress = publish() if restarts else None
    assert (progress or publish())["stateOperators"][0]["numRowsTotal"] == 30
    publish()

    emitted = windows.read_closed_word_counts(spark, f"{tmp_path}/out")
    expected = [(start, "word", 2 + (start > 800)) for start in range(710, 1010, 10)]
    expected += [(start, "on", 1) for start in range(1110, 1410, 10)]
    assert_rows(
        emitted.select(F.unix_seconds("window_start") - origin, "word", "n"), expected
    )


def test_publish_command_respects_max_delay(spark, log, tmp_path):
    log.send("word", second=1000)
    log.send("next", second=1025)
    path_args = [
        "--source",
        str(log.path),
        "--output",
        f"{tmp_path}/out",
        "--checkpoint",
        log.checkpoint,
    ]
    cli.main(["publish", *path_args, "--max-delay", "5"])
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (710, 1010, "word", 1),
        (720, 1020, "word", 1),
    ]


def test_kafka_records_are_converted_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = create_local_df(
        spark,
        [(b"k", "é".encode(), "bugs", 2, 7, datetime.fromtimestamp(9, UTC))],
        schema,
    )
    assert rows(from_kafka(records)) == [("bugs", 2, 7, 9.0, "é")]
