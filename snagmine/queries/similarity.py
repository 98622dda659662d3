"""Text similarity queries that compare bugs with known-problem templates and with each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.operators import phrases, templates
from snagmine.operators.history import open_reports
from snagmine.operators.messages import message_corpus, filter_by_topic
from snagmine.operators.nearest import MIN_COSINE, nearest_bugs
from snagmine.plans.inputs import Tracker
from snagmine.schemas import MESSAGE_KEY
from snagmine.scratch import materialize, new_run_dir
from snagmine.sources.tables import read_table, write_output


def _load_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    dictionary_df = read_table(spark, tables_dir, "dictionary_words")
    return templates.clean_templates(
        read_table(spark, tables_dir, "bug_templates"), dictionary_df
    )


def template_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the cosine similarity between each resolved bug and every template it shares a term with."""
    corpus_df = Tracker.from_tables(spark, tables_dir).corpus()
    return templates.template_matches(corpus_df, _load_templates(spark, tables_dir))


def template_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each template's matches and best matches among resolved bugs, to find unused or overly broad ones."""
    corpus_df = Tracker.from_tables(spark, tables_dir).corpus()
    return templates.template_coverage(corpus_df, _load_templates(spark, tables_dir))


def template_common_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the longest contiguous sequence of two or more terms that a resolved bug shares with each template."""
    corpus_df = Tracker.from_tables(spark, tables_dir).corpus()
    return templates.longest_common_runs(corpus_df, _load_templates(spark, tables_dir))


def template_aligned_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align each resolved bug to a template's required part, keywords and optional part, and score the similarity."""
    corpus_df = Tracker.from_tables(spark, tables_dir).stored_corpus(
        *templates.PLACEHOLDER_ATTRIBUTES
    )
    return templates.aligned_similarity(corpus_df, _load_templates(spark, tables_dir))


def discover_templates(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    min_terms: int = phrases.MIN_TERMS,
    min_bugs: int = phrases.MIN_BUGS,
) -> DataFrame:
    """Return the frequent phrases in resolved bugs, each with the first template that contains it.

    Phrases with no matching template are written to ``proposals`` as keywords for new templates.
    """
    phrases_df = phrases.closed_phrases(
        Tracker.from_tables(spark, tables_dir).corpus(), min_terms, min_bugs
    )
    annotated_df = materialize(
        phrases.with_containing_template(
            phrases_df, _load_templates(spark, tables_dir), min_terms
        )
    )
    proposals_df = annotated_df.filter(F.isnull("template_id")).drop("template_id")
    write_output(
        proposals_df, output_dir or new_run_dir(spark, "templates"), "proposals"
    )
    return annotated_df


def nearest_resolved_bug(
    spark: SparkSession, tables_dir: str, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Find the most similar resolved bug for each new bug in the message log, if any meets ``min_cosine``."""
    tracker = Tracker.from_tables(spark, tables_dir)
    new_bugs_df = message_corpus(
        filter_by_topic(read_table(spark, tables_dir, "bug_messages")),
        tracker.dictionary,
    )
    nearest_df = nearest_bugs(
        new_bugs_df, tracker.corpus(), MESSAGE_KEY, min_cosine=min_cosine
    )
    return nearest_df.withColumnRenamed("nearest_id", "resolved_id")


def open_bug_duplicates(
    spark: SparkSession, tables_dir: str, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Find open bugs that are likely duplicates of a resolved bug, based on cosine similarity."""
    tracker = Tracker.from_tables(spark, tables_dir)
    open_df = tracker.descriptions(open_reports(tracker.reports))
    return nearest_bugs(
        open_df, tracker.corpus(), min_cosine=min_cosine
    ).withColumnRenamed("nearest_id", "resolved_id")
