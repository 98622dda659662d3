"""Column expressions for distances between a point and cluster centres."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from snagmine.functions.arrays import let

# Scores and distances within this tolerance are treated as equal.
TIE_TOLERANCE = 1e-9


def squared_distance(point: Sequence[Column], centre: Column) -> Column:
    """Return the squared Euclidean distance between the `point` columns and the `centre` array."""
    diffs = (coordinate - centre[axis] for axis, coordinate in enumerate(point))
    return reduce(add, (diff**2 for diff in diffs))


def nearest_centre(point: Sequence[Column], centres: Column) -> Column:
    """Return ``(cluster_id, squared_distance)`` for the nearest centre, breaking ties by lowest index."""

    def select_nearest(distances: Column) -> Column:
        nearest_mask = let(
            F.array_min(distances) + TIE_TOLERANCE,
            lambda threshold: F.transform(
                distances, lambda distance: distance <= threshold
            ),
        )
        return let(
            (F.array_position(nearest_mask, True) - 1).cast("int"),
            lambda index: F.struct(
                index.alias("cluster_id"),
                F.get(distances, index).alias("squared_distance"),
            ),
        )

    return let(
        F.transform(centres, lambda centre: squared_distance(point, centre)),
        select_nearest,
    )
