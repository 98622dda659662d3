"""Queries over reports, change logs and dumps: first values, data quality checks and incremental merges."""

from pyspark.sql import DataFrame, SparkSession

from snagmine.operators import history, lifecycles
from snagmine.plans.ingest import materialize_records
from snagmine.plans.inputs import Tracker
from snagmine.plans.refresh import TrackerStore
from snagmine.scratch import new_run_dir
from snagmine.sources.dumps import validate_lines
from snagmine.sources.records import parse_lines
from snagmine.sources.tables import read_table


def resolved_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the reports whose status is exactly RESOLVED."""
    return history.resolved_reports(read_table(spark, tables_dir, "bug_reports"))


def first_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first value of each attribute for each bug."""
    return history.first_values(read_table(spark, tables_dir, "bug_history"))


def bug_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one wide row per bug with its report and the first values from all eleven change logs."""
    tracker = Tracker.from_tables(spark, tables_dir)
    return history.attach_attributes(tracker.reports, tracker.history)


def first_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count how often the first values used for scoring were later changed."""
    tracker = Tracker.from_tables(spark, tables_dir)
    return history.first_value_drift(tracker.reports, tracker.history)


def history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each change log against the reports and count the resolved bugs with no value in it."""
    tracker = Tracker.from_tables(spark, tables_dir)
    return history.history_coverage(tracker.reports, tracker.history)


def bug_lifecycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each bug's time to resolution and its reopen and reassignment counts."""
    tracker = Tracker.from_tables(spark, tables_dir)
    return lifecycles.bug_lifecycles(tracker.reports, tracker.history)


def validate_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the lines of a landed dump by file and validation outcome."""
    return validate_lines(read_table(spark, tables_dir, "dump_lines"))


def merge_dump_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the dump's reports into a stored copy of the report table and return each bug's merge outcome."""
    store = TrackerStore(spark, output_dir or new_run_dir(spark, "tracker"))
    store.reports.seed(read_table(spark, tables_dir, "bug_reports"))
    return store.merge_reports(parse_lines(read_table(spark, tables_dir, "dump_lines")))


def merge_dump_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the dump's new records into a stored copy of the history table and return the inserted rows."""
    store = TrackerStore(spark, output_dir or new_run_dir(spark, "tracker"))
    store.history.seed(read_table(spark, tables_dir, "bug_history"))
    return store.merge_history(
        materialize_records(parse_lines(read_table(spark, tables_dir, "dump_lines")))
    )
