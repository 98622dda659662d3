"""Merge a newer, overlapping dump into a tracker's existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmine.operators.lookup import fits_broadcast
from snagmine.schemas import HISTORY_COLUMNS, REPORT_FIELDS


def upsert_reports(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert reports by id and label each with its ``outcome``: inserted, updated or kept.

    If a bug has several incoming rows, the one with the highest ``line_id`` is used and overwrites every field.
    """
    fields = F.struct(*REPORT_FIELDS)
    old, new = F.col("old"), F.col("new")
    latest = incoming.groupBy("id").agg(F.max_by(fields, "line_id").alias("new"))
    outcome = (
        F.when(old.isNull(), "inserted").when(new != old, "updated").otherwise("kept")
    )
    return (
        existing.select("id", fields.alias("old"))
        .join(latest, "id", "full")
        .select("id", F.coalesce(new, old).alias("merged"), outcome.alias("outcome"))
        .select("id", "merged.*", "outcome")
    )


def find_new_history_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in the existing history, using null-safe equality.

    Rows are compared by grouping on all columns, so neither heavily edited bugs nor duplicate rows cause
    skew. If the incoming ids fit in a broadcast, the history of other bugs is filtered out before the shuffle.
    """
    incoming_ids = incoming.select("id").distinct()
    if fits_broadcast(incoming_ids):
        existing = existing.join(F.broadcast(incoming_ids), "id", "left_semi")
    combined = existing.withColumn("held", F.lit(True)).unionByName(
        incoming.withColumn("held", F.lit(False))
    )
    return (
        combined.groupBy(*HISTORY_COLUMNS)
        .agg(F.bool_or("held").alias("held"))
        .filter(~F.col("held"))
        .drop("held")
    )
