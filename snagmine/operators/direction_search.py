"""Find each probe's most similar bug among long texts, using locality-sensitive filters.

Filter depth adapts to the data. A probe whose filter buckets are small is compared with all their bugs in one pass.
A probe in hot buckets, such as those with many reports of one stack trace, is compared with a sample, which raises its
cosine threshold. It is then deferred to deeper filters, using only as many tables as the higher threshold needs.

Filter rows carry sketches instead of terms. Terms are fetched for pairs with close sketches, which are scored exactly.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.functions.arrays import nested_literal
from snagmine.functions.geometry import TIE_TOLERANCE
from snagmine.operators import direction_filters as filters
from snagmine.operators.lookup import lookup_join
from snagmine.operators.numbering import top_per_group
from snagmine.scratch import materialize

log = logging.getLogger(__name__)

DEPTHS = (1, 2, 3, 4, 6, 12, 24, 48)
# False negative rate per depth for a match just above the probe's threshold. It falls steeply for closer matches.
MISS_CHANCE = 0.004
# Standard deviations by which a sketch Hamming distance may exceed its expected value at the threshold.
SKETCH_DEVIATIONS = 3.5
# A probe is deferred if its sketch comparisons exceed MEETINGS_PER_ROW per filter it would have at the next depth.
# Above FEW_TABLES tables, the savings must also cover the filters of its bugs. Both affect performance only.
MEETINGS_PER_ROW, FEW_TABLES = 4, 48
# Number of sampled candidates scored for a probe before it moves to the next depth.
SAMPLED_MATCHES = 4
# Number of similarity tiers (the ``rung`` column) used to plan table counts. The first is the minimum cosine,
# and each subsequent tier halves the distance to 1.
N_RUNGS = 8

_CARRIED = "doc bigint, is_bug boolean, is_long boolean, id bigint, floor double, reach double, rung int"


def search_by_direction(
    documents: DataFrame,
    min_cosine: float,
    best_matches: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield one materialized ``(doc, bug, cosine)`` DataFrame per depth.

    Two documents are compared only if at least one of them has ``is_long`` set.

    `documents` has ``doc``, ``is_bug``, ``is_long``, ``id``, ``norm2``, ``entries`` of ``(rest, term, tf)``, and for
    probes the cosine threshold ``floor``. `best_matches` scores candidate pairs ``(doc, bug, floor)``.
    """
    documents = materialize(
        documents.withColumn("reach", F.col("entries")[0]["rest"] / F.col("norm2"))
    )
    n_bugs = documents.filter("is_bug").count()
    depths = [depth for depth in DEPTHS if _expected_bucket_size(n_bugs, depth) <= 1]
    if math.isinf(_tables_for_tier(depths[0], min_cosine, 0)):
        depths = DEPTHS

    for depth, next_depth in zip_longest(depths, depths[1:]):
        documents = documents.withColumn("rung", _similarity_tier(min_cosine))
        tiers = [
            tier
            for (tier,) in documents.filter(~F.col("is_bug"))
            .select("rung")
            .distinct()
            .collect()
        ]
        if not tiers:
            return
        filter_rows = _explode_filters(
            documents,
            depth,
            {tier: _tables_for_tier(depth, min_cosine, tier) for tier in tiers},
        )
        probes, bugs = filter_rows.filter(~F.col("is_bug")), _select_bug_columns(
            filter_rows.filter("is_bug")
        )
        bucket_sizes = materialize(bugs.groupBy("filter").count())
        next_tables = {
            tier: _tables_for_tier(next_depth, min_cosine, tier)
            for tier in tiers
            if next_depth
        }
        deferred_ids = _probes_to_defer(
            lookup_join(probes, bucket_sizes, "filter"), next_tables, n_bugs
        )
        if deferred_ids.isEmpty():
            yield materialize(
                best_matches(
                    _close_pairs(
                        lookup_join(bugs, probes, "filter", frequencies=bucket_sizes)
                    )
                )
            )
            return

        log.info(
            "Some probes are in crowds and go on to filters of depth %d", next_depth
        )
        immediate, deferred = (
            lookup_join(probes, deferred_ids, "doc", how)
            for how in ("left_anti", "left_semi")
        )
        candidate_pairs = _close_pairs(
            lookup_join(bugs, immediate, "filter", frequencies=bucket_sizes)
        )
        deferred_filters = materialize(deferred.select("filter").distinct())
        candidate_bugs = lookup_join(
            bugs, deferred_filters, "filter", "left_semi", frequencies=bucket_sizes
        )
        matches = materialize(
            best_matches(
                candidate_pairs.unionByName(
                    _sample_candidates(deferred, candidate_bugs)
                )
            )
        )
        yield matches
        documents = materialize(
            _get_remaining_documents(documents, deferred, candidate_bugs, matches)
        )


def _expected_bucket_size(n_bugs: int, depth: int) -> float:
    """Return the expected number of bugs per filter, assuming all bugs are unrelated."""
    return (
        n_bugs * filters.FILTERS_PER_TABLE / (2 * filters.DIRECTIONS_PER_SET) ** depth
    )


@cache
def _tables_for_tier(depth: int, min_cosine: float, rung: int) -> float:
    return filters.tables_needed(depth, 1 - (1 - min_cosine) / 2**rung, MISS_CHANCE)


def _min_projected_cosine() -> Column:
    """Return the cosine threshold for the projected vectors, which omit terms absent from the other side."""
    return F.least(F.col("floor") / F.sqrt("reach"), F.lit(1.0))


def _similarity_tier(min_cosine: float) -> Column:
    return sum(
        (_min_projected_cosine() >= 1 - (1 - min_cosine) / 2**tier).cast("int")
        for tier in range(1, N_RUNGS)
    )


def _explode_filters(
    documents: DataFrame, depth: int, tables: Mapping[int, int]
) -> DataFrame:
    """Return one row per document and ``filter``. Probes use their tier's table count and bugs use the maximum."""
    is_bug = F.col("is_bug")
    is_long = F.col("is_long")
    max_tables = max(tables.values())
    n_tables = (
        F.when(is_bug, max_tables)
        .otherwise(_value_for_tier(tables))
        .cast("int")
        .alias("n_tables")
    )
    passthrough_cols = (field.split()[0] for field in _CARRIED.split(","))
    hashed = documents.select(
        *passthrough_cols,
        F.col("entries.term").alias("terms"),
        F.col("entries.tf").alias("tfs"),
        n_tables,
    )
    hashed = hashed.repartition(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc"
    ).mapInArrow(
        partial(filters.take_filters, depth=depth, max_tables=max_tables),
        f"{_CARRIED}, sketch array<bigint>, filters array<bigint>",
    )
    # Long and short bugs use separate filter key spaces, and only long probes search both.
    key_spaces = F.when(is_long & ~is_bug, F.lit([True, False])).otherwise(
        F.array(is_long | ~is_bug)
    )
    exploded = (
        materialize(hashed)
        .withColumn("lane", F.explode(key_spaces))
        .select("*", F.posexplode("filters"))
    )
    join_key = F.xxhash64(
        "lane", F.floor(F.col("pos") / filters.FILTERS_PER_TABLE), "col"
    )
    expected_distance = F.acos(_min_projected_cosine()) / math.pi * filters.SKETCH_BITS
    max_distance = (
        expected_distance + SKETCH_DEVIATIONS * F.sqrt(expected_distance) + 1
    ).alias("allowed")
    return exploded.select(
        join_key.alias("filter"),
        "doc",
        "is_bug",
        "id",
        "floor",
        "reach",
        "rung",
        "sketch",
        max_distance,
    )


def _value_for_tier(values: Mapping[int, float]) -> Column:
    return nested_literal(
        [values.get(tier) for tier in range(N_RUNGS)], "array<double>"
    )[F.col("rung")]


def _select_bug_columns(filter_rows: DataFrame) -> DataFrame:
    prefixed_cols = (
        F.col(name).alias(f"bug_{name}") for name in ("doc", "reach", "sketch")
    )
    return filter_rows.select("filter", F.col("id").alias("bug"), *prefixed_cols)


def _probes_to_defer(
    probe_buckets: DataFrame, next_tables: Mapping[int, float], n_bugs: int
) -> DataFrame:
    """Return the ``doc`` ids of probes whose sketch comparisons would cost more than using deeper filters."""
    cost_per_table = filters.FILTERS_PER_TABLE * MEETINGS_PER_ROW
    deferral_costs = {
        tier: n_tables * cost_per_table
        for tier, n_tables in next_tables.items()
        if math.isfinite(n_tables)
    }
    probe_costs = probe_buckets.groupBy("doc", "rung").agg(
        F.sum("count").alias("load"), F.max("count").alias("crowd")
    )
    expensive_probes = materialize(
        probe_costs.filter(F.col("load") > _value_for_tier(deferral_costs))
    )
    tier_totals = (
        expensive_probes.groupBy("rung")
        .agg(F.sum("load"), F.count("*"), F.sum("crowd"))
        .collect()
    )
    deferred_tiers = [
        tier
        for tier, n_comparisons, n_probes, n_candidates in tier_totals
        if next_tables[tier] <= FEW_TABLES
        or n_comparisons > deferral_costs[tier] * (n_probes + min(n_candidates, n_bugs))
    ]
    return expensive_probes.filter(F.col("rung").isin(deferred_tiers)).select("doc")


def _close_pairs(meetings: DataFrame) -> DataFrame:
    word_indices = range(filters.SKETCH_BITS // 64)
    hamming_distance = sum(
        F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("bug_sketch")[i]))
        for i in word_indices
    )
    non_self_pairs = meetings.filter(~F.col("id").eqNullSafe(F.col("bug"))).withColumn(
        "differing", hamming_distance
    )
    can_meet_threshold = F.sqrt(F.col("reach") * F.col("bug_reach")) >= F.col("floor")
    candidate_pairs = non_self_pairs.filter(
        can_meet_threshold & (F.col("differing") <= F.col("allowed"))
    )
    return candidate_pairs.select("doc", "bug", "floor", "differing")


def _sample_candidates(probes: DataFrame, bugs: DataFrame) -> DataFrame:
    order = [F.desc("bug_reach"), F.xxhash64("bug", "filter")]
    sampled_bugs = materialize(
        top_per_group(bugs, ["filter"], order, MEETINGS_PER_ROW, "rank")
    )
    candidate_pairs = _close_pairs(
        lookup_join(probes, sampled_bugs, "filter")
    ).distinct()
    return top_per_group(
        candidate_pairs, ["doc"], ["differing", "bug"], SAMPLED_MATCHES, "rank"
    ).drop("rank")


def _get_remaining_documents(
    documents: DataFrame,
    deferred: DataFrame,
    candidate_bugs: DataFrame,
    matches: DataFrame,
) -> DataFrame:
    """Return the deferred probes, with thresholds raised by their best match, and the bugs that share their filters."""
    remaining_keys = (
        deferred.select("doc", "is_bug")
        .union(candidate_bugs.select("bug_doc", F.lit(True)))
        .distinct()
    )
    best_scores = matches.select("doc", F.lit(False).alias("is_bug"), "cosine")
    remaining = documents.join(remaining_keys, ["doc", "is_bug"], "left_semi").join(
        best_scores, ["doc", "is_bug"], "left"
    )
    updated = remaining.withColumn(
        "floor", F.coalesce(F.col("cosine") + TIE_TOLERANCE, "floor")
    ).drop("cosine")
    return updated.filter(F.col("is_bug") | (F.sqrt("reach") >= F.col("floor")))
