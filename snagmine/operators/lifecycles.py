"""Bug lifecycle metrics derived from the ordered status and assignee change logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snagmine.operators.history import QUEUE_SUFFIX, RESOLVED

STATUS_LOG = "bug_status"
ASSIGNEE_LOG = "assigned_to"
REOPENED = "REOPENED"
# Logs are processed in blocks of 2^14 seconds (about 4.5 hours).
TIME_BLOCK_BITS = 14


def bug_lifecycles(
    reports: DataFrame, history: DataFrame, block_bits: int = TIME_BLOCK_BITS
) -> DataFrame:
    """Return ``(id, resolved_at, seconds_to_resolve, n_reopened, n_handovers)`` for every report.

    A bug is resolved at its earliest RESOLVED status. Consecutive REOPENED statuses count as one reopening, and a
    handover is a reassignment from one person to another. Entries are ordered by timestamp, then value; those missing
    either are ignored, as are assignments to queues. A duration that overflows 64 bits is null.

    Transitions are counted within time blocks and then across block boundaries. This spreads bugs with many
    automated edits across tasks to avoid skew.
    """
    attr, value = F.col("attr"), F.col("what")
    is_person = (attr == ASSIGNEE_LOG) & (value != "") & ~value.endswith(QUEUE_SUFFIX)
    changes = (
        history.filter((attr == STATUS_LOG) | is_person)
        .select("id", "attr", "changed_at", "what")
        .dropna()
    )
    entries = changes.distinct().withColumn(
        "block", F.shiftright("changed_at", block_bits)
    )

    previous = F.lag(value).over(
        Window.partitionBy("id", "attr", "block").orderBy("changed_at", value)
    )
    entry = F.struct("changed_at", value)
    blocks = (
        entries.withColumn("previous", previous)
        .groupBy("id", "attr", "block")
        .agg(
            F.min(entry)["what"].alias("first"),
            F.max(entry)["what"].alias("last"),
            F.count_if(
                F.isnotnull("previous")
                & _is_reopen_or_handover(F.col("previous"), value)
            ).alias("n_within"),
            F.min(
                F.when((attr == STATUS_LOG) & (value == RESOLVED), F.col("changed_at"))
            ).alias("resolved_at"),
        )
    )

    bug_window = Window.partitionBy("id").orderBy("attr", "block")
    prev_block_last = F.when(
        F.lag(attr).over(bug_window) == attr, F.lag("last").over(bug_window)
    )
    block_counts = blocks.withColumn(
        "n",
        F.col("n_within")
        + _is_reopen_or_handover(prev_block_last, F.col("first")).cast("int"),
    )
    per_bug = block_counts.groupBy("id").agg(
        F.min("resolved_at").alias("resolved_at"),
        F.sum(F.when(attr == STATUS_LOG, F.col("n"))).alias("n_reopened"),
        F.sum(F.when(attr == ASSIGNEE_LOG, F.col("n"))).alias("n_handovers"),
    )
    return reports.join(per_bug.hint("merge"), "id", "left").select(
        "id",
        "resolved_at",
        F.try_subtract("resolved_at", "opening").alias("seconds_to_resolve"),
        *(F.zeroifnull(name).alias(name) for name in ("n_reopened", "n_handovers")),
    )


def _is_reopen_or_handover(previous: Column, value: Column) -> Column:
    """Check whether `previous` to `value` is a reopening or a handover. `previous` is null for a log's first entry."""
    is_event = F.when(F.col("attr") == STATUS_LOG, value == REOPENED).otherwise(
        previous.isNotNull()
    )
    return is_event & ~value.eqNullSafe(previous)
