"""Main pipeline: read a tracker's files, cluster related resolved bugs and write a report."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.operators import clusters, kmeans, patterns, scores
from snagmine.operators.corpus import keep_terms
from snagmine.operators.kmeans import (
    ERROR_THRESHOLD,
    MAX_CLUSTERS,
    N_CLUSTERS,
    Centres,
    Trial,
)
from snagmine.operators.topics import N_TOPICS
from snagmine.parallel import run_in_parallel
from snagmine.plans.inputs import Tracker
from snagmine.plans.topics import DEFAULT_SEED, TopicRun, learn_topics
from snagmine.schemas import CATEGORY_ATTRIBUTES, TEXT_ATTRIBUTES, TRIAGE_ATTRIBUTES
from snagmine.scratch import create_local_df, materialize, scratch_scope
from snagmine.sources.tables import write_output
from snagmine.sources.word_lists import WordFiles

log = logging.getLogger(__name__)

SCORED_ATTRIBUTES = (*TRIAGE_ATTRIBUTES, *CATEGORY_ATTRIBUTES)
SUMMARY_SCHEMA = "n_docs bigint, alpha double, beta double, final_error double"


def score_bugs(
    corpus: DataFrame,
    category_codes: DataFrame,
    frequent_terms: DataFrame,
    topic_terms: DataFrame | None = None,
) -> DataFrame:
    """Add ``x``, ``y`` and their component scores to a corpus that includes `SCORED_ATTRIBUTES`.

    Without `topic_terms`, topic scoring is disabled and the coordinates are purely rule-based.
    """
    bugs = corpus.select("id", *SCORED_ATTRIBUTES, "terms")
    if topic_terms is None:
        bugs = bugs.withColumn("n_topic", F.lit(0))
    else:
        bugs = (
            keep_terms(bugs, topic_terms, "listed")
            .withColumn("n_topic", F.size("listed"))
            .drop("listed")
        )
    bugs = patterns.keep_frequent_terms(bugs, frequent_terms).drop("kept_terms")
    return scores.with_metadata_score(
        scores.with_content_score(scores.with_triage_score(bugs)), category_codes
    )


def score_by_rules(tracker: Tracker) -> DataFrame:
    """Run `score_bugs` on a tracker's resolved bugs without topic scoring, which is cheap and deterministic."""
    corpus, category_codes = run_in_parallel(
        tracker.spark,
        lambda: tracker.stored_corpus(*SCORED_ATTRIBUTES),
        lambda: scores.category_codes(tracker.history),
    )
    return score_bugs(corpus, category_codes, patterns.frequent_terms(corpus))


def score_with_topics(
    tracker: Tracker,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    n_topics: int = N_TOPICS,
) -> tuple[DataFrame, TopicRun]:
    """Fit a new topic model and run `score_bugs` with its top terms.

    Writes ``corpus``, ``topic_model``, ``topic_terms`` and ``frequent_terms``.
    """
    corpus = write_output(
        tracker.corpus(*TEXT_ATTRIBUTES, *SCORED_ATTRIBUTES), output_dir, "corpus"
    )
    topic_run, frequent_terms, category_codes = run_in_parallel(
        tracker.spark,
        lambda: learn_topics(corpus, output_dir, seed=seed, n_topics=n_topics),
        lambda: write_output(
            patterns.frequent_terms(corpus), output_dir, "frequent_terms"
        ),
        lambda: scores.category_codes(tracker.history),
    )
    return (
        score_bugs(
            corpus, category_codes, frequent_terms, topic_run.write_topic_terms()
        ),
        topic_run,
    )


def cluster_by_rules(tracker: Tracker, *extra_cols: str) -> DataFrame:
    """Cluster the resolved bugs deterministically, keeping `extra_cols` from the `score_bugs` output."""
    points = materialize(score_by_rules(tracker).select("id", "x", "y", *extra_cols))
    return kmeans.fit_deterministic(kmeans.build_weighted_points(points)).assign(points)


@dataclass(frozen=True)
class ClusterRun:
    """The results of the clustering pipeline.

    `assignments` is ``(id, x, y, cluster_id, squared_distance)`` and `summary` is a single row of metrics. `trials`
    lists every fit in order; `centres` come from the last one.
    """

    corpus: DataFrame
    centres: Centres
    assignments: DataFrame
    summary: DataFrame
    trials: list[Trial]

    def bugs(self) -> DataFrame:
        """Return every bug with its coordinates, its cluster centre and whether it appears in the report."""
        enriched = self.centres.with_centre(
            clusters.with_cluster_size(self.assignments)
        )
        centre_cols = (
            F.col("centre")[index].alias(f"centre_{axis}")
            for index, axis in enumerate(self.centres.axes)
        )
        return enriched.select(
            "id",
            "x",
            "y",
            "cluster_id",
            *centre_cols,
            (F.col("n_bugs") > 1).alias("in_report"),
        )

    def bugs_with_errors(self) -> DataFrame:
        """Return `bugs` with the last trial's cluster count as ``k`` and the cost of every trial as ``errors``."""
        errors = F.lit([trial.cost for trial in self.trials]).cast("array<double>")
        return self.bugs().withColumns(
            {"k": F.lit(self.trials[-1].k if self.trials else 0), "errors": errors}
        )


def cluster_tracker(
    tracker: Tracker,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    *,
    n_topics: int = N_TOPICS,
    k: int = N_CLUSTERS,
    max_k: int = 0,
    threshold: float = ERROR_THRESHOLD,
) -> ClusterRun:
    """Clean the resolved bugs, extract topics and frequent terms, compute 2D coordinates and run k-means.

    If `max_k` exceeds `k`, the cluster count increases until the error is below `threshold` or `max_k` is reached.
    Writes ``corpus``, ``topic_model``, ``topic_terms``, ``frequent_terms``, ``centres``, ``assignments``,
    ``report`` and ``summary`` to `output_dir`, overwriting the previous run's outputs.
    """
    spark = tracker.spark
    scored_bugs, topic_run = score_with_topics(tracker, output_dir, seed, n_topics)
    points = materialize(scored_bugs.select("id", "x", "y"))
    weighted_points = kmeans.build_weighted_points(points)
    trials = kmeans.sweep_cluster_count(
        weighted_points, seed=seed, start=k, max_k=max(k, max_k), threshold=threshold
    )
    centres, error = (
        (trials[-1].centres, trials[-1].cost)
        if trials
        else (Centres(kmeans.PLANE, []), 0.0)
    )
    assignments = write_output(centres.assign(points), output_dir, "assignments")
    run_in_parallel(
        spark,
        lambda: centres.save(spark, output_dir),
        lambda: write_output(
            clusters.cluster_report(assignments), output_dir, "report"
        ),
    )
    log.info("The clustering error is %s", error)
    summary = create_local_df(
        spark,
        [(topic_run.n_docs, topic_run.model.alpha, topic_run.model.beta, error)],
        SUMMARY_SCHEMA,
    )
    return ClusterRun(
        topic_run.corpus,
        centres,
        assignments,
        write_output(summary, output_dir, "summary"),
        trials,
    )


def cluster_resolved_bugs(
    spark: SparkSession,
    input_dir: str,
    dictionary_file: WordFiles,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    **options,
) -> ClusterRun:
    """Run `cluster_tracker` with `options` on a dump of twelve JSON Lines files. Any invalid line fails the job."""
    with scratch_scope(spark):
        tracker = Tracker.from_files(
            spark, input_dir, dictionary_file, (*TEXT_ATTRIBUTES, *SCORED_ATTRIBUTES)
        )
        return cluster_tracker(tracker, output_dir, seed, **options)


def cluster_with_growing_k(
    spark: SparkSession,
    input_dir: str,
    dictionary_file: WordFiles,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    threshold: float = ERROR_THRESHOLD,
    max_k: int = MAX_CLUSTERS,
) -> ClusterRun:
    """Run `cluster_resolved_bugs`, sweeping k when the cluster count is unknown. All trials share one topic model."""
    return cluster_resolved_bugs(
        spark,
        input_dir,
        dictionary_file,
        output_dir,
        seed,
        threshold=threshold,
        max_k=max_k,
    )
