"""Feature scores that map each resolved bug to a 2D point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.operators import scores
from snagmine.plans.clustering import score_by_rules, score_with_topics
from snagmine.plans.inputs import Tracker
from snagmine.plans.topics import DEFAULT_SEED
from snagmine.schemas import CATEGORY_ATTRIBUTES, TRIAGE_ATTRIBUTES
from snagmine.scratch import new_run_dir
from snagmine.sources.tables import read_table


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign a dense integer code to every product, component, operating system and version."""
    return scores.category_codes(read_table(spark, tables_dir, "bug_history"))


def triage_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each resolved bug by its initial priority and severity."""
    bugs_df = Tracker.from_tables(spark, tables_dir).resolved_bugs(*TRIAGE_ATTRIBUTES)
    return scores.with_triage_score(bugs_df).drop(*TRIAGE_ATTRIBUTES)


def metadata_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each resolved bug's four category codes and their sum, which is its x coordinate."""
    tracker = Tracker.from_tables(spark, tables_dir)
    bugs_df = tracker.resolved_bugs(*CATEGORY_ATTRIBUTES)
    codes_df = scores.category_codes(tracker.history)
    return scores.with_metadata_score(bugs_df, codes_df).select(
        "id", *scores.CODE_COLUMNS, "x"
    )


def rule_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each resolved bug's coordinates with topic scoring disabled."""
    return score_by_rules(Tracker.from_tables(spark, tables_dir)).select("id", "x", "y")


def bug_points(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each resolved bug's coordinates: x from metadata, y from triage, topic terms and frequent terms."""
    tracker = Tracker.from_tables(spark, tables_dir)
    scored_df, _ = score_with_topics(
        tracker, output_dir or new_run_dir(spark, "points"), seed
    )
    return scored_df.select(
        "id",
        "x",
        "triage",
        F.size("terms").alias("n_terms"),
        "n_frequent",
        "n_topic",
        "y",
    )


def approx_point_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quantiles of x and y, to check whether either will dominate the unscaled clustering."""
    return scores.point_quantiles(rule_points(spark, tables_dir))
