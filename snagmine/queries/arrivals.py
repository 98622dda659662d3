"""Queries over the message log of incoming bugs.

Each stream runs until it has processed all available messages. Its checkpoint, models and output table are
stored in `output_dir`; rerunning with the same directory resumes from the checkpoint.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from snagmine.folders import is_committed
from snagmine.operators import messages
from snagmine.operators.bayes import NaiveBayes
from snagmine.operators.topics import TopicModel
from snagmine.plans.classification import train_classifier
from snagmine.plans.inputs import Tracker
from snagmine.plans.topics import DEFAULT_SEED, learn_topics
from snagmine.schemas import TEXT_ATTRIBUTES
from snagmine.scratch import new_run_dir
from snagmine.sources.tables import (
    read_output,
    read_table,
    get_table_path,
    write_output,
)
from snagmine.streaming import intake, tagging, terms, topics, windows
from snagmine.streaming.sink import StreamTable, process_available_messages
from snagmine.streaming.source import read_topic_stream


def _run_stream(
    spark: SparkSession, tables_dir: str, folder: str, table: StreamTable
) -> DataFrame:
    return process_available_messages(
        read_topic_stream(spark, get_table_path(tables_dir, "bug_messages")),
        table,
        f"{folder}/checkpoint",
    )


def _read_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dictionary_words")


def _saved_classifier(spark: SparkSession, tables_dir: str, folder: str) -> NaiveBayes:
    model_dir = f"{folder}/classifier"
    if not NaiveBayes.is_saved(spark, model_dir):
        labels = read_table(spark, tables_dir, "bug_labels")
        train_classifier(
            Tracker.from_tables(spark, tables_dir), labels, "problem_class", model_dir
        )
    return NaiveBayes.load(spark, model_dir)


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize message lateness per partition, to help choose a watermark delay."""
    bug_messages = messages.filter_by_topic(
        read_table(spark, tables_dir, "bug_messages")
    )
    return messages.summarize_lateness(messages.message_delays(bug_messages))


def stream_archive(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every message on the bug topic exactly once and return the archive's contents."""
    folder = output_dir or new_run_dir(spark, "archive")
    source_path = get_table_path(tables_dir, "bug_messages")
    archive_path = f"{folder}/messages"
    intake.archive_topic(
        spark, source_path, messages.BUG_TOPIC, archive_path, f"{folder}/checkpoint"
    ).awaitTermination()
    return intake.read_archive(spark, archive_path)


def stream_offset_ranges(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the offsets consumed by each micro-batch and return the read progress per partition."""
    folder = output_dir or new_run_dir(spark, "ledger")
    return _run_stream(
        spark,
        tables_dir,
        folder,
        intake.build_offset_ledger_table(spark, f"{folder}/offsets"),
    )


def stream_corpus(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each incoming description with the same preprocessing as the corpus of resolved bugs."""
    folder = output_dir or new_run_dir(spark, "cleaning")
    table = intake.build_cleaned_bugs_table(
        spark, f"{folder}/corpus", _read_dictionary(spark, tables_dir)
    )
    return _run_stream(spark, tables_dir, folder, table)


def stream_merge_descriptions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the table of first descriptions, handling late and duplicate messages."""
    folder = output_dir or new_run_dir(spark, "descriptions")
    table = intake.build_first_descriptions_table(
        spark, f"{folder}/descriptions", read_table(spark, tables_dir, "bug_history")
    )
    return _run_stream(spark, tables_dir, folder, table)


def stream_word_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the raw words of incoming bugs over a five-minute window that slides every ten seconds."""
    folder = output_dir or new_run_dir(spark, "words")
    return _run_stream(
        spark, tables_dir, folder, windows.word_counts(spark, f"{folder}/word_counts")
    )


def stream_word_peaks(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    period: windows.Period = windows.ALL_TIME,
) -> DataFrame:
    """Find the five-minute window with the highest count for each word, to identify when a problem spiked."""
    folder = output_dir or new_run_dir(spark, "words")
    counts = _run_stream(
        spark,
        tables_dir,
        folder,
        windows.word_counts(spark, f"{folder}/word_counts", period),
    )
    return windows.find_peak_windows(counts, "word")


def stream_closed_word_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_delay: timedelta = messages.LATE_AFTER,
) -> DataFrame:
    """Emit the word counts of each sliding five-minute window once, when the window closes."""
    folder = output_dir or new_run_dir(spark, "words")
    stream = read_topic_stream(spark, get_table_path(tables_dir, "bug_messages"))
    counts_path = f"{folder}/closed_word_counts"
    windows.publish_closed_word_counts(
        stream, counts_path, f"{folder}/checkpoint", max_delay=max_delay
    ).awaitTermination()
    return windows.read_closed_word_counts(spark, counts_path)


def stream_classify(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the problem class of each incoming bug with a classifier that is trained once and reused."""
    folder = output_dir or new_run_dir(spark, "classes")
    model = _saved_classifier(spark, tables_dir, folder)
    table = tagging.predictions(
        spark, f"{folder}/predictions", model, _read_dictionary(spark, tables_dir)
    )
    return _run_stream(spark, tables_dir, folder, table)


def stream_class_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming bugs by predicted problem class over a five-minute window that slides every ten seconds."""
    folder = output_dir or new_run_dir(spark, "classes")
    model = _saved_classifier(spark, tables_dir, folder)
    table = windows.class_counts(
        spark, f"{folder}/class_counts", model, _read_dictionary(spark, tables_dir)
    )
    return _run_stream(spark, tables_dir, folder, table)


def stream_best_template(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tag each incoming bug with the most similar known-problem template."""
    folder = output_dir or new_run_dir(spark, "templates")
    templates = read_table(spark, tables_dir, "bug_templates")
    table = tagging.build_template_tags_table(
        spark, f"{folder}/matches", templates, _read_dictionary(spark, tables_dir)
    )
    return _run_stream(spark, tables_dir, folder, table)


def stream_unseen_terms(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find out-of-vocabulary terms in incoming bugs, using the resolved bugs' vocabulary as of the first run."""
    folder = output_dir or new_run_dir(spark, "terms")
    tracker = Tracker.from_tables(spark, tables_dir)
    if not is_committed(spark, f"{folder}/known_terms"):
        write_output(tracker.bags().select("term").distinct(), folder, "known_terms")
    known_terms = read_output(spark, folder, "known_terms")
    table = terms.unseen_terms(
        spark, f"{folder}/unseen_terms", known_terms, tracker.dictionary
    )
    return _run_stream(spark, tables_dir, folder, table)


def approx_heavy_terms(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track heavy hitters (terms that make up at least 0.2% of the stream) with a fixed number of counters."""
    folder = output_dir or new_run_dir(spark, "terms")
    table = terms.build_heavy_hitters_table(
        spark, f"{folder}/counters", _read_dictionary(spark, tables_dir)
    )
    return _run_stream(spark, tables_dir, folder, table)


def stream_topic_update(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Incrementally update the five topics with incoming bugs, and return the updated and original weights."""
    folder = output_dir or new_run_dir(spark, "topics")
    tracker = Tracker.from_tables(spark, tables_dir)
    if not TopicModel.is_saved(spark, f"{folder}/topic_model"):
        learn_topics(tracker.stored_corpus(*TEXT_ATTRIBUTES), folder, seed=seed)
    model = TopicModel.load(spark, f"{folder}/topic_model")
    table = topics.build_incremental_topics_table(
        spark, f"{folder}/topic_counts", model, tracker.dictionary, seed
    )
    return _run_stream(spark, tables_dir, folder, table)
