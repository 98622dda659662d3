"""Score each bug on two axes: x from its metadata, and y from its triage fields and text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmine.operators.lookup import lookup_join
from snagmine.operators.numbering import number_rows
from snagmine.schemas import CATEGORY_ATTRIBUTES

# The initial priorities and severities that receive the triage score, and the amount added to y for each
# occurrence of a topic term or a frequent term.
SCORED_PRIORITIES = ("P1", "P2", "P3")
SCORED_SEVERITIES = ("major", "critical", "enhancement")
TRIAGE_SCORE = 100
TOPIC_TERM_SCORE = 10.0
FREQUENT_TERM_SCORE = 10.0

CODE_COLUMNS = tuple(f"{attribute}_code" for attribute in CATEGORY_ATTRIBUTES)
SIGNALS = (*CODE_COLUMNS, "priority_score", "severity_score", "n_frequent")


def category_codes(history: DataFrame) -> DataFrame:
    """Return ``(attr, what, code)``, encoding each category's historical values from 0 in lexicographic order."""
    category_history = history.filter(
        F.col("attr").isin(*CATEGORY_ATTRIBUTES) & F.col("what").isNotNull()
    )
    return number_rows(
        category_history.select("attr", "what").distinct(),
        ["what"],
        "code",
        within="attr",
    )


def with_metadata_score(bugs: DataFrame, codes: DataFrame) -> DataFrame:
    """Add a code column for each category and their sum ``x``, treating missing codes as 0."""
    for attribute, column in zip(CATEGORY_ATTRIBUTES, CODE_COLUMNS):
        attribute_codes = (
            codes.filter(F.col("attr") == attribute)
            .select("what", "code")
            .toDF(attribute, column)
        )
        bugs = lookup_join(bugs, attribute_codes, attribute, "left")
    return bugs.withColumn(
        "x", sum(F.coalesce(column, F.lit(0.0)) for column in CODE_COLUMNS)
    )


def with_triage_score(bugs: DataFrame) -> DataFrame:
    """Add ``priority_score``, ``severity_score`` and their sum ``triage``."""
    priority = F.when(
        F.col("priority").isin(*SCORED_PRIORITIES), TRIAGE_SCORE
    ).otherwise(0)
    severity = F.when(
        F.col("severity").isin(*SCORED_SEVERITIES), TRIAGE_SCORE
    ).otherwise(0)
    return bugs.withColumns(
        {
            "priority_score": priority,
            "severity_score": severity,
            "triage": priority + severity,
        }
    )


def with_content_score(bugs: DataFrame) -> DataFrame:
    """Add ``y``, computed from ``triage``, ``n_topic`` and ``n_frequent``. The score has no upper bound."""
    term_score = (
        F.col("n_topic") * TOPIC_TERM_SCORE + F.col("n_frequent") * FREQUENT_TERM_SCORE
    )
    return bugs.withColumn("y", F.col("triage") + term_score)


def scaled_features(
    bugs: DataFrame, feature_cols: Sequence[str] = SIGNALS
) -> DataFrame:
    """Return ``id`` and the non-negative `feature_cols`, each divided by its maximum so that none dominates."""
    max_values = bugs.agg(*(F.max(column) for column in feature_cols)).first()
    scaled = (
        (F.col(column) / (max_value or 1)).alias(column)
        for column, max_value in zip(feature_cols, max_values)
    )
    return bugs.select("id", *scaled)


def point_quantiles(
    points: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of both axes in one pass using mergeable sketches, with relative rank error 1/`accuracy`."""
    fractions = [percentile / 100 for percentile in percentiles]
    per_axis = (
        points.unpivot([], ["x", "y"], "axis", "value")
        .groupBy("axis")
        .agg(
            F.percentile_approx("value", fractions, accuracy).alias("estimate"),
            F.count("*").alias("n_bugs"),
        )
    )
    labelled = per_axis.withColumn("pct", F.lit(list(percentiles)))
    return labelled.select("axis", F.inline(F.arrays_zip("pct", "estimate")), "n_bugs")
