"""Mine a bug tracker with Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.operators.bayes import NaiveBayes
from snagmine.operators.kmeans import ERROR_THRESHOLD, N_CLUSTERS
from snagmine.operators.messages import BUG_TOPIC, LATE_AFTER
from snagmine.operators.topics import N_TOPICS
from snagmine.plans import clustering, ingest, matching, topics
from snagmine.plans.refresh import ClusterStore, TrackerStore
from snagmine.queries.catalog import named_queries
from snagmine.scratch import materialize
from snagmine.session import get_or_create_session, get_local_mode_settings
from snagmine.sources.dumps import BadDump, read_lines, validate_lines
from snagmine.sources.tables import write_output
from snagmine.sources.word_lists import read_word_list
from snagmine.streaming import intake, sink, tagging, terms, windows
from snagmine.streaming.source import read_topic_stream

MAX_DISPLAY_ROWS = 100


def _instant(text: str) -> datetime:
    try:
        given = datetime.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected a time such as 2024-07-01T09:30, not {text!r}"
        ) from None
    return given if given.tzinfo else given.replace(tzinfo=UTC)


OPTIONS = {
    "input": {"required": True, "help": "folder of the tracker's JSON files"},
    "dictionary": {
        "required": True,
        "nargs": "+",
        "help": "files of ordinary words; add a stop list to use it",
    },
    "output": {"required": True, "help": "folder for the job's tables"},
    "checkpoint": {"required": True, "help": "folder for the stream's checkpoint"},
    "source": {
        "required": True,
        "help": "kafka://<bootstrap servers>, or the path of a Parquet message log",
    },
    "topic": {"default": BUG_TOPIC, "help": "topic on which new bugs arrive"},
    "live": {
        "action": "store_true",
        "help": "keep running, every ten seconds, instead of only catching up",
    },
    "max-delay": {
        "type": float,
        "default": LATE_AFTER.total_seconds(),
        "help": "seconds to wait for late messages",
    },
    "since": {
        "type": _instant,
        "help": "only windows that start at this time or later; UTC unless it says otherwise",
    },
    "until": {"type": _instant, "help": "only windows that start before this time"},
    "classifier": {
        "help": "folder of a saved classifier, to predict and count classes too"
    },
    "exports": {
        "action": "store_true",
        "help": "the input is whole-file exports, not JSON lines",
    },
    "seed": {
        "type": int,
        "default": topics.DEFAULT_SEED,
        "help": "seed of the random starts",
    },
    "topics": {"type": int, "default": N_TOPICS, "help": "number of topics"},
    "clusters": {"type": int, "default": N_CLUSTERS, "help": "number of clusters"},
    "max-clusters": {
        "type": int,
        "default": 0,
        "help": "raise the number of clusters in steps of five up to this",
    },
    "threshold": {
        "type": float,
        "default": ERROR_THRESHOLD,
        "help": "stop raising it once the error is below this",
    },
    "assign": {
        "action": "store_true",
        "help": "also keep the bugs assigned to clusters that are fitted only once",
    },
}


def _show(frame: DataFrame) -> None:
    frame.show(MAX_DISPLAY_ROWS, truncate=80)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the usable and unusable lines of a dump, per file and reason."""
    counts = validate_lines(read_lines(spark, args.input))
    _show(counts.drop("first_line_id").orderBy("file_name", "outcome"))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a raw dump or exports into the tables reports, history, corpus and quarantine."""
    receive = ingest.receive_exports if args.exports else ingest.receive_dump
    delivery = receive(spark, args.input, args.output)
    delivery.write_reports()
    delivery.write_history()
    delivery.write_corpus(args.dictionary)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a dump into the stored reports and history, and recount the stored vocabulary."""
    store = TrackerStore(spark, args.output)
    touched = store.merge_dump(read_lines(spark, args.input))
    dictionary = read_word_list(spark, args.dictionary)
    if args.assign:
        tracker = store.tracker(dictionary)
        ClusterStore(spark, args.output).seed(tracker).update(tracker, touched)
    counts = store.recount_vocabulary(dictionary)
    changed = F.count_if(F.col("n_before") != F.col("n_after"))
    _show(counts.select(F.count("*").alias("n_terms"), changed.alias("n_recounted")))


def obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of superseded table versions that earlier refreshes left, and that may be deleted."""
    for store in (
        TrackerStore(spark, args.output),
        ClusterStore(spark, args.output).assignments,
    ):
        for folder in store.obsolete_folders():
            print(folder)


def discover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the topics of the resolved bugs."""
    listed = topics.discover_topics(
        spark, args.input, args.dictionary, args.output, args.seed, n_topics=args.topics
    )
    _show(listed.filter(F.col("term_rank") <= 10).orderBy("topic", "term_rank"))


def cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a report of clusters of related resolved bugs."""
    options = {
        "n_topics": args.topics,
        "k": args.clusters,
        "max_k": args.max_clusters,
        "threshold": args.threshold,
    }
    run = clustering.cluster_resolved_bugs(
        spark, args.input, args.dictionary, args.output, args.seed, **options
    )
    _show(run.summary)


def match(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster the resolved bugs, then match each arriving bug to a cluster."""
    messages = read_topic_stream(spark, args.source, args.topic)
    run = matching.match_new_bugs(
        spark,
        args.input,
        args.dictionary,
        messages,
        args.output,
        args.seed,
        live=args.live,
    )
    run.query.awaitTermination()


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy every message of a topic to a folder exactly once."""
    copying = intake.archive_topic(
        spark, args.source, args.topic, args.output, args.checkpoint, live=args.live
    )
    copying.awaitTermination()


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep offsets, cleaned bugs, sliding word counts and dominant terms of arriving bugs up to date."""
    dictionary = materialize(read_word_list(spark, args.dictionary))
    tables = [
        intake.build_offset_ledger_table(spark, f"{args.output}/offsets"),
        intake.build_cleaned_bugs_table(spark, f"{args.output}/corpus", dictionary),
        windows.word_counts(spark, f"{args.output}/word_counts"),
        terms.build_heavy_hitters_table(spark, f"{args.output}/counters", dictionary),
    ]
    if args.classifier:
        model = NaiveBayes.load(spark, args.classifier)
        tables.append(
            tagging.predictions(spark, f"{args.output}/predictions", model, dictionary)
        )
        tables.append(
            windows.class_counts(
                spark, f"{args.output}/class_counts", model, dictionary
            )
        )
    messages = read_topic_stream(spark, args.source, args.topic)
    sink.start(
        messages, *tables, checkpoint_dir=f"{args.output}/checkpoint", live=args.live
    ).awaitTermination()


def words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the words that `watch` has counted most often within five minutes, each with its busiest window."""
    counts = windows.word_counts(
        spark, f"{args.output}/word_counts", windows.Period(args.since, args.until)
    )
    _show(
        windows.find_peak_windows(counts.result(), "word").orderBy(F.desc("n"), "word")
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the word counts of each five-minute window to a folder once, when the window closes."""
    messages = read_topic_stream(spark, args.source, args.topic)
    options = {"max_delay": timedelta(seconds=args.max_delay)}
    counting = windows.publish_closed_word_counts(
        messages, args.output, args.checkpoint, live=args.live, **options
    )
    counting.awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named analysis over a folder of Parquet tables."""
    result = named_queries()[args.name](spark, args.tables)
    _show(write_output(result, args.output, args.name) if args.output else result)


def _help_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("%", "%%")


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="snagmine", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *options: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=_help_summary(run), description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(f"--{option}", **OPTIONS[option])
        return command

    add(validate, "input")
    add(load, "input", "dictionary", "output", "exports")
    add(refresh, "input", "dictionary", "output", "assign")
    add(obsolete, "output")
    add(discover, "input", "dictionary", "output", "seed", "topics")
    add(
        cluster,
        "input",
        "dictionary",
        "output",
        "seed",
        "topics",
        "clusters",
        "max-clusters",
        "threshold",
    )
    add(match, "input", "dictionary", "source", "topic", "output", "seed", "live")
    add(archive, "source", "topic", "output", "checkpoint", "live")
    add(watch, "source", "topic", "dictionary", "output", "classifier", "live")
    add(words, "output", "since", "until")
    add(publish, "source", "topic", "output", "checkpoint", "max-delay", "live")

    names = add(query).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in named_queries().items():
        named = names.add_parser(
            name, help=_help_summary(function), description=function.__doc__
        )
        named.add_argument(
            "--tables", required=True, help="folder of the Parquet tables"
        )
        named.add_argument(
            "--output",
            help="folder in which to write the whole result under the query's name",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("snagmine").setLevel(logging.INFO)
    settings = get_local_mode_settings(args.local) if args.local else {}
    try:
        args.run(get_or_create_session(settings | dict(args.conf)), args)
    except BadDump as error:
        raise SystemExit(f"snagmine: {error}") from None
