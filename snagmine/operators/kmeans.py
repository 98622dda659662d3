"""K-means on a few numeric columns.

Scores are integers, so many bugs have identical coordinates. Every fit therefore runs on weighted points:
the distinct points, each weighted by its bug count. This is equivalent to clustering the individual bugs,
but each iteration scans one row per point, and that table grows far more slowly than the number of bugs.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.functions.arrays import nested_literal
from snagmine.functions.geometry import TIE_TOLERANCE, nearest_centre
from snagmine.parallel import run_in_parallel
from snagmine.scratch import create_local_df, materialize
from snagmine.sources.tables import read_output, write_output

log = logging.getLogger(__name__)

PLANE = ("x", "y")
N_CLUSTERS = 25
MAX_ITERATIONS = 20
# A sweep increases k until the cost is below ERROR_THRESHOLD or k reaches MAX_CLUSTERS.
ERROR_THRESHOLD = 5.0
MAX_CLUSTERS = 50
# Number of candidate points collected per pass of farthest-first initialization.
SHORTLIST_SIZE = 2000


@cache
def _nearest_centre(axes: tuple[str, ...]) -> Column:
    """Build the expression that finds the nearest centre in ``_centres``, cached for reuse across passes."""
    return F.inline(
        F.array(nearest_centre([F.col(axis) for axis in axes], F.col("_centres")))
    )


@dataclass(frozen=True)
class Centres:
    """Cluster centres over the columns `axes`. A centre's index in `points` is its cluster id."""

    axes: tuple[str, ...]
    points: list[list[float]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centre and the ``squared_distance`` to it."""
        return (
            df.withColumn("_centres", self._as_column())
            .select("*", _nearest_centre(self.axes))
            .drop("_centres")
        )

    def with_centre(self, assigned: DataFrame) -> DataFrame:
        """Add ``centre``, the coordinates of each row's cluster centre."""
        return assigned.withColumn("centre", self._as_column()[F.col("cluster_id")])

    def _as_column(self) -> Column:
        return nested_literal(self.points, "array<array<double>>")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with ``cluster_id`` and one ``centre_<axis>`` column per axis."""
        schema = ", ".join(
            ["cluster_id int", *(f"centre_{axis} double" for axis in self.axes)]
        )
        return create_local_df(
            spark,
            ((cluster_id, *point) for cluster_id, point in enumerate(self.points)),
            schema,
        )

    def costs(self, weighted_points: DataFrame) -> DataFrame:
        """Return `table` with each cluster's ``n_bugs`` and ``cost``, the sum of squared distances to its centre."""
        cluster_stats = (
            self.assign(weighted_points)
            .groupBy("cluster_id")
            .agg(
                F.sum("n_bugs").alias("n_bugs"),
                F.sum(F.col("n_bugs") * F.col("squared_distance")).alias("cost"),
            )
        )
        return (
            self.table(weighted_points.sparkSession)
            .join(cluster_stats, "cluster_id", "left")
            .fillna(0, ["n_bugs", "cost"])
        )

    def total_cost(self, weighted_points: DataFrame) -> float:
        """Return the sum of squared distances from all bugs to their nearest centre (WSSSE)."""
        return (
            self.assign(weighted_points)
            .select(F.sum(F.col("n_bugs") * F.col("squared_distance")))
            .first()[0]
            or 0.0
        )

    def save(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Write `table` to the ``centres`` output."""
        return write_output(self.table(spark).coalesce(1), output_dir, "centres")

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> Self:
        table = read_output(spark, output_dir, "centres")
        axes = tuple(column.removeprefix("centre_") for column in table.columns[1:])
        return cls(axes, [list(row[1:]) for row in sorted(table.collect())])


def build_weighted_points(points: DataFrame, axes: Sequence[str] = PLANE) -> DataFrame:
    """Return the distinct points weighted by ``n_bugs``, materialized for repeated scans."""
    return materialize(
        points.groupBy(*axes)
        .agg(F.count("*").alias("n_bugs"))
        .sortWithinPartitions(*axes)
    )


def _axes(weighted_points: DataFrame) -> tuple[str, ...]:
    return tuple(weighted_points.drop("n_bugs").columns)


def fit_seeded(
    weighted_points: DataFrame,
    *,
    seed: int,
    k: int = N_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> Centres:
    """Fit up to `k` centres with random k-means|| initialization. With `k` or fewer points, each is a centre."""
    axes = _axes(weighted_points)
    first_points = weighted_points.select(*axes).take(k + 1)
    if len(first_points) <= k:
        return Centres(axes, sorted(map(list, first_points)))
    if k == 1:
        return refine_centres(
            weighted_points, Centres(axes, [list(first_points[0])]), 1
        )
    features = weighted_points.select(
        array_to_vector(F.array(*axes)).alias("features"), "n_bugs"
    )
    model = KMeans(k=k, maxIter=max_iterations, seed=seed, weightCol="n_bugs").fit(
        features
    )
    return Centres(axes, [centre.tolist() for centre in model.clusterCenters()])


def fit_deterministic(
    weighted_points: DataFrame, *, k: int = N_CLUSTERS, iterations: int = MAX_ITERATIONS
) -> Centres:
    """Fit up to `k` centres. The same points always produce the same centres and cluster ids."""
    return refine_centres(
        weighted_points, farthest_first(weighted_points, k), iterations
    )


def farthest_first(
    weighted_points: DataFrame, k: int, shortlist_size: int = SHORTLIST_SIZE
) -> Centres:
    """Select centres by farthest-first traversal, using the lexicographically smallest point to start and break ties.

    One pass per centre would be slow, so each pass collects the `shortlist_size` farthest points. Distances
    only decrease as centres are added, so a selection from the shortlist is correct as long as it ranks no
    lower than the shortlist's last point originally did. Otherwise a new pass begins.
    """
    axes = _axes(weighted_points)
    selected = [
        list(row) for row in weighted_points.select(*axes).orderBy(*axes).take(1)
    ]
    while selected and len(selected) < k:
        remaining = (
            Centres(axes, selected)
            .assign(weighted_points)
            .filter(F.col("squared_distance") > 0)
        )
        rows = (
            remaining.select(*axes, "squared_distance")
            .orderBy(F.desc("squared_distance"), *axes)
            .take(shortlist_size)
        )
        if not rows:
            break
        *last_point, last_distance = rows[-1]
        candidates = np.array(sorted(rows))
        points = candidates[:, :-1]
        distances = candidates[:, -1]
        while len(selected) < k:
            farthest_idx = distances.argmax()
            if (-distances[farthest_idx], points[farthest_idx].tolist()) > (
                -last_distance,
                last_point,
            ):
                break
            selected.append(points[farthest_idx].tolist())
            distances = np.minimum(
                distances, ((points - points[farthest_idx]) ** 2).sum(axis=1)
            )
    return Centres(axes, selected)


def refine_centres(
    weighted_points: DataFrame, centres: Centres, iterations: int
) -> Centres:
    """Run Lloyd's algorithm from `centres` for up to `iterations` steps, stopping early on convergence."""
    features = weighted_points.select(*centres.axes, "n_bugs")
    points = np.array(centres.points, dtype=float)
    for _ in range(iterations if centres.points else 0):
        totals = _cluster_totals(features, points)
        sums, sizes = totals[:, :-1], totals[:, -1:]
        previous = points
        points = np.divide(sums, sizes, out=points.copy(), where=sizes > 0)
        if np.array_equal(points, previous):
            break
    return Centres(centres.axes, points.tolist())


def _cluster_totals(weighted_points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return one row per cluster with its weighted coordinate sums followed by its bug count.

    Each task aggregates its partition into one such matrix, so an iteration needs no shuffle.
    """
    shape = (len(centres), centres.shape[1] + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            *axes, n_bugs = (column.to_numpy() for column in batch.columns)
            distances = sum(
                (axis[:, None] - centre_coords) ** 2
                for axis, centre_coords in zip(axes, centres.T)
            )
            nearest = (
                distances <= distances.min(axis=1, keepdims=True) + TIE_TOLERANCE
            ).argmax(axis=1)
            np.add.at(
                totals,
                nearest,
                np.column_stack([*(axis * n_bugs for axis in axes), n_bugs]),
            )
        yield pa.record_batch({"totals": [totals.ravel()]})

    partition_totals = weighted_points.mapInArrow(
        aggregate_partition, "totals array<double>"
    ).collect()
    return np.reshape(partition_totals, (-1, *shape)).sum(axis=0)


@dataclass(frozen=True)
class Trial:
    """The result of fitting one value of k in a sweep."""

    k: int
    centres: Centres
    cost: float


def sweep_cluster_count(
    weighted_points: DataFrame,
    *,
    seed: int,
    start: int = N_CLUSTERS,
    step: int = 5,
    max_k: int = MAX_CLUSTERS,
    threshold: float = ERROR_THRESHOLD,
    parallelism: int = 6,
) -> list[Trial]:
    """Fit increasing k, up to `max_k`, until the cost is below `threshold`. The last trial is the selected model.

    A single fit rarely saturates the Spark cluster, so `parallelism` values of k are fitted concurrently.
    """

    def run_trial(k: int) -> Trial:
        centres = fit_seeded(weighted_points, seed=seed, k=k)
        return Trial(k, centres, centres.total_cost(weighted_points))

    trials: list[Trial] = []
    pending = (
        []
        if weighted_points.isEmpty()
        else [partial(run_trial, k) for k in range(start, max_k + 1, step)]
    )
    for offset in range(0, len(pending), parallelism):
        for trial in run_in_parallel(
            weighted_points.sparkSession, *pending[offset : offset + parallelism]
        ):
            log.info("%d clusters leave an error of %s", trial.k, trial.cost)
            trials.append(trial)
            if trial.cost < threshold:
                return trials
    return trials
