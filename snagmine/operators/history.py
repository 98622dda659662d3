"""Flatten reports and change logs to one row per bug, and compute data quality metrics for the logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.schemas import ATTRIBUTES, HISTORY_COLUMNS

RESOLVED = "RESOLVED"
OPEN_STATUSES = ("UNCONFIRMED", "NEW", "ASSIGNED", "REOPENED")
# Assignees with this suffix are queues, not people.
QUEUE_SUFFIX = "-inbox"


def resolved_reports(reports: DataFrame) -> DataFrame:
    """Return the bugs whose status is exactly RESOLVED. All models are trained on these."""
    return reports.filter(F.col("current_status") == RESOLVED)


def open_reports(reports: DataFrame) -> DataFrame:
    """Return the bugs that are still open."""
    return reports.filter(F.col("current_status").isin(*OPEN_STATUSES))


def _earliest(condition: Column | None = None) -> Column:
    """Aggregate to the earliest entry. Null timestamps sort last and ties go to the smallest value."""
    entry = F.struct(
        F.col("changed_at").isNull().alias("untimed"), "changed_at", "what"
    )
    return F.min(entry if condition is None else F.when(condition, entry))


def _latest() -> Column:
    """Aggregate to the latest entry. Null timestamps sort first and ties go to the largest value."""
    return F.max(F.struct("changed_at", "what"))


def _drop_null_values(history: DataFrame) -> DataFrame:
    return history.filter(F.col("what").isNotNull())


def first_values(history: DataFrame, keys: Sequence[str] = ("id", "attr")) -> DataFrame:
    """Return the first non-null value and its timestamp for each bug and attribute.

    Partial aggregation reduces each log to one row per task before the shuffle, so bugs with many
    automated edits do not cause skew.
    """
    return (
        _drop_null_values(history)
        .groupBy(*keys)
        .agg(_earliest().alias("entry"))
        .select(*keys, "entry.changed_at", "entry.what")
    )


def attach_attributes(
    reports: DataFrame, history: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Add one column per attribute with the bug's first value, or null if it has none."""
    initial_values = (
        _drop_null_values(history)
        .filter(F.col("attr").isin(*attributes))
        .groupBy("id")
        .agg(
            *(
                _earliest(F.col("attr") == name)["what"].alias(name)
                for name in attributes
            )
        )
    )
    # Both sides grow with the number of bugs. A sort-merge join also leaves the result partitioned by id,
    # so downstream per-bug aggregations need no additional shuffle.
    return reports.join(initial_values.hint("merge"), "id", "left")


def final_assignees(history: DataFrame) -> DataFrame:
    """Return ``(id, assignee)`` for the bugs whose latest assignee is a person."""
    assignments = _drop_null_values(history).filter(F.col("attr") == "assigned_to")
    latest = assignments.groupBy("id").agg(_latest()["what"].alias("assignee"))
    return latest.filter(
        (F.col("assignee") != "") & ~F.col("assignee").endswith(QUEUE_SUFFIX)
    )


def first_value_drift(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Per attribute, count the resolved bugs that were edited and those whose first and latest values differ."""
    per_bug = (
        _drop_null_values(history)
        .groupBy("id", "attr")
        .agg(
            (F.min("what") != F.max("what")).alias("edited"),
            (_earliest()["what"] != _latest()["what"]).alias("differs"),
        )
    )
    return (
        per_bug.join(resolved_reports(reports), "id", "left_semi")
        .groupBy("attr")
        .agg(
            F.count("*").alias("n_bugs"),
            F.count_if("edited").alias("n_edited"),
            F.count_if("differs").alias("n_differs"),
        )
    )


def history_coverage(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Per attribute, count duplicate, null-valued and orphaned rows, and the resolved bugs with no value."""
    row_count = F.col("count")
    per_bug = (
        history.groupBy(*HISTORY_COLUMNS)
        .count()
        .groupBy("id", "attr")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(row_count - 1).alias("n_repeats"),
            F.sum(F.when(F.col("what").isNull(), row_count).otherwise(0)).alias(
                "n_null_what"
            ),
        )
    )
    statuses = reports.select(
        "id", F.col("current_status").eqNullSafe(RESOLVED).alias("resolved")
    )
    per_attribute = (
        per_bug.join(statuses, "id", "left")
        .groupBy("attr")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_repeats", "n_null_what")
            ),
            F.sum(
                F.when(F.col("resolved").isNull(), F.col("n_rows")).otherwise(0)
            ).alias("n_orphans"),
            F.max("n_rows").alias("max_rows_per_bug"),
            F.count_if(
                F.col("resolved") & (F.col("n_rows") > F.col("n_null_what"))
            ).alias("n_covered"),
        )
    )
    n_resolved = resolved_reports(reports).select(F.count("*")).scalar()
    return per_attribute.withColumn(
        "n_resolved_missing", n_resolved - F.col("n_covered")
    ).drop("n_covered")
