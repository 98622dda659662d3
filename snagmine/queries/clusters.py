"""K-means clustering of resolved bugs. Topic scoring is disabled, so the input points are deterministic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.operators import clusters, kmeans, scores
from snagmine.operators.patterns import frequent_terms
from snagmine.parallel import run_in_parallel
from snagmine.plans.clustering import cluster_by_rules, score_by_rules
from snagmine.plans.inputs import Tracker
from snagmine.plans.refresh import ClusterStore, TrackerStore
from snagmine.plans.topics import DEFAULT_SEED
from snagmine.queries.points import rule_points
from snagmine.scratch import create_local_df, materialize, new_run_dir
from snagmine.sources.tables import read_table, write_output

SWEEP = "k int, centres array<array<double>>, cost double, chosen boolean"


def _load_weighted_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans.build_weighted_points(rule_points(spark, tables_dir))


def fit_cluster_centres(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save 25 centres with seeded random initialization, and return each with its bug count and cost."""
    points_df = _load_weighted_points(spark, tables_dir)
    centres = kmeans.fit_seeded(points_df, seed=seed)
    centres.save(spark, output_dir or new_run_dir(spark, "clusters"))
    return centres.costs(points_df)


def repeatable_centres(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save 25 centres with deterministic initialization, so clusters and their ids are reproducible."""
    centres = kmeans.fit_deterministic(_load_weighted_points(spark, tables_dir))
    return centres.save(spark, output_dir or new_run_dir(spark, "clusters"))


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each resolved bug to its nearest centre in the deterministic clustering."""
    return cluster_by_rules(Tracker.from_tables(spark, tables_dir))


def cluster_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the sum of squared errors of the deterministic clustering, per cluster and in total."""
    points_df = _load_weighted_points(spark, tables_dir)
    centres = kmeans.fit_deterministic(points_df)
    total_cost_col = F.lit(centres.total_cost(points_df)).alias("total_cost")
    return centres.costs(points_df).select(
        "cluster_id", "n_bugs", "cost", total_cost_col
    )


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect each deterministic cluster's bug ids into one array. Use cluster_member_blocks for very large ones."""
    return clusters.cluster_members(assign_clusters(spark, tables_dir))


def cluster_member_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect each deterministic cluster's bug ids into sorted arrays of bounded length, for any cluster size."""
    return clusters.member_blocks(assign_clusters(spark, tables_dir))


def refresh_clusters(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored assignments from the newer dump without refitting, so cluster definitions stay stable."""
    store_dir = output_dir or new_run_dir(spark, "clusters")
    tracker = Tracker.from_tables(spark, tables_dir)
    tracker_store, cluster_store = run_in_parallel(
        spark,
        lambda: TrackerStore(spark, store_dir).seed_tables(tracker),
        lambda: ClusterStore(spark, store_dir).seed(tracker),
    )
    affected_bugs_df = tracker_store.merge_dump(
        read_table(spark, tables_dir, "dump_lines")
    )
    return cluster_store.update(
        tracker_store.tracker(tracker.dictionary), affected_bugs_df
    )


def cluster_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the members and coordinates of clusters with more than one bug, overwriting the previous report."""
    report_df = clusters.cluster_report(assign_clusters(spark, tables_dir))
    return write_output(
        report_df, output_dir or new_run_dir(spark, "clusters"), "report"
    )


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each deterministic cluster by its size, top product and top terms by document frequency."""
    assignments_df = cluster_by_rules(
        Tracker.from_tables(spark, tables_dir), "product", "terms", "triage"
    )
    return clusters.cluster_profiles(assignments_df, frequent_terms(assignments_df))


def sweep_cluster_count(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    threshold: float = kmeans.ERROR_THRESHOLD,
    max_k: int = kmeans.MAX_CLUSTERS,
) -> DataFrame:
    """Increase k, up to ``max_k``, until the error falls below ``threshold``, and save the last model."""
    trials = kmeans.sweep_cluster_count(
        _load_weighted_points(spark, tables_dir),
        seed=seed,
        max_k=max_k,
        threshold=threshold,
    )
    if trials:
        trials[-1].centres.save(spark, output_dir or new_run_dir(spark, "clusters"))
    rows = [
        (trial.k, trial.centres.points, trial.cost, trial is trials[-1])
        for trial in trials
    ]
    return create_local_df(spark, rows, SWEEP)


def suggested_cluster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest k as the number of products times the mean number of components per product."""
    bugs_df = Tracker.from_tables(spark, tables_dir).resolved_bugs(
        "product", "component"
    )
    return clusters.suggested_cluster_count(bugs_df)


def cluster_many_dimensions(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster on seven scaled features, avoiding the bias of summing them into two coordinates."""
    raw_features_df = materialize(
        score_by_rules(Tracker.from_tables(spark, tables_dir)).select(
            "id", *scores.SIGNALS
        )
    )
    scaled_features_df = scores.scaled_features(raw_features_df.fillna(0))
    centres = kmeans.fit_seeded(
        kmeans.build_weighted_points(scaled_features_df, scores.SIGNALS), seed=seed
    )
    assignments_df = centres.with_centre(centres.assign(scaled_features_df))
    return assignments_df.select(
        "id", F.array(*scores.SIGNALS).alias("features"), "cluster_id", "centre"
    )
