"""Nearest-neighbour search over bugs by cosine similarity of term counts, without comparing all pairs.

Joining on shared terms is quadratic when some terms occur in a third of all bugs. This branch-and-bound search
extends prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007):

* Documents that differ only in terms absent from the other side are deduplicated before the search.
* Terms are ordered from rare to common. Documents are joined on a *path*: a prefix of their shared terms.
* A document's *reach* on a path is the fraction of its squared norm that can still overlap, which excludes
  the terms that the path skips. The cosine is at most the square root of the product of both reaches, so a
  document keeps only the paths on which its reach is at least the squared threshold.
* On each path a query is compared with a fixed number of candidates, the bugs with the highest reach. The next
  bug's reach bounds the rest. The path is extended by a term only if that bound exceeds the query's best match.
* Bit signatures prune most candidates before their terms are fetched.

These steps are exact, but long documents, such as pasted stack traces, would generate too many paths. Where the bound
does not resolve their single-term paths, a short document is compared with all long ones on the path, which is also
exact. Pairs of long documents, and short documents with too many long candidates, fall back to `direction_search`.
Its false negative rate depends only on the cosine, and is about 1% or less for a match at the threshold. The
returned cosines are always exact.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snagmine.functions.arrays import array_sum
from snagmine.functions.geometry import TIE_TOLERANCE
from snagmine.operators.direction_search import search_by_direction
from snagmine.operators.lookup import lookup_join, task_count
from snagmine.operators.numbering import top_per_group
from snagmine.operators.pair_cosines import score_pairs
from snagmine.parallel import run_in_parallel
from snagmine.scratch import materialize

log = logging.getLogger(__name__)

MIN_COSINE = 0.8
# Candidates per query and path, and the maximum distinct terms for which a document's paths are extended.
WIDTH = 128
SPLIT_UP_TO = 24
# Long queries have more paths and cost more to score, so they get fewer candidates per path.
LONG_WIDTH = 16
# Short documents with more long candidates than this use direction filters, which unlike direct comparison need disk.
DIRECT_MEETINGS = 1 << 15
# Signatures quantize each term's fraction of the squared norm to this many bits.
SHARE_DIGITS = 8

# Fields of a vector entry: the squared norm of the suffix starting at this term, its 64-bit hash, and its count.
_ENTRY = ("rest", "term", "tf")
# A document's state on a path: hashes of the path's terms and of their counts, the sum of those counts'
# squares, the number of entries consumed so far, and the minimum cosine for a match.
_PATH_STATE = ("doc", "path", "counts", "mass", "passed", "floor")
_MEETING = ("path", "is_long")


def nearest_bugs(
    queries: DataFrame,
    corpus: DataFrame,
    keys: Sequence[str] = (),
    *,
    min_cosine: float = MIN_COSINE,
    width: int = WIDTH,
    split_up_to: int = SPLIT_UP_TO,
) -> DataFrame:
    """Return `keys`, ``id``, ``nearest_id`` and ``cosine`` for each query with a match of at least `min_cosine`.

    Both inputs need ``id`` and ``terms``. A query never matches the bug with its own id, and ties are broken
    arbitrarily. `width` affects only performance. A document is long if it has more than `split_up_to` distinct terms.
    """
    if width < 2:
        raise ValueError(
            "width must be at least 2, since one of the bugs met may be the probe itself"
        )
    documents = materialize(
        queries.select(F.lit(False).alias("is_bug"), *keys, "id", "terms")
        .unionByName(
            corpus.select(F.lit(True).alias("is_bug"), "id", "terms"),
            allowMissingColumns=True,
        )
        .withColumn("doc", F.monotonically_increasing_id())
    )
    vectors, query_mapping = _deduplicate_vectors(_build_vectors(documents))
    vectors = vectors.withColumn("is_long", F.size("entries") > split_up_to)
    initial_state = {
        "path": 0,
        "counts": 0,
        "mass": 0.0,
        "passed": 0,
        "floor": min_cosine - TIE_TOLERANCE,
    }
    paths = _extend_paths(
        vectors.withColumns(
            {name: F.lit(value) for name, value in initial_state.items()}
        )
    )

    matches, unresolved = _match_top_candidates(paths, vectors, width)
    if unresolved is not None:
        short_matches, long_matches = run_in_parallel(
            queries.sparkSession,
            lambda: _search_short(unresolved, vectors, width),
            lambda: _search_long(unresolved, vectors, min_cosine, split_up_to),
        )
        matches = reduce(DataFrame.unionByName, short_matches + long_matches, matches)

    best = _best_per_probe(matches)
    matched = lookup_join(
        query_mapping, best.withColumnRenamed("doc", "stand_in"), "stand_in"
    ).join(documents, "doc")
    return matched.select(*keys, "id", F.col("bug").alias("nearest_id"), "cosine")


def _build_vectors(documents: DataFrame) -> DataFrame:
    """Compute each document's ``norm2``, ``signature`` and ``entries`` (terms present on both sides, rarest first)."""
    is_bug = F.col("is_bug")
    shared_terms = materialize(
        documents.select(is_bug, F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy(F.xxhash64("term").alias("term"))
        .agg((F.count_if(is_bug).cast("double") * F.count_if(~is_bug)).alias("n_pairs"))
        .filter(F.col("n_pairs") > 0)
    )
    occurrences = documents.repartition("doc").select(
        "doc", is_bug, "id", F.explode("terms").alias("term")
    )
    counts = occurrences.groupBy(
        "doc", is_bug, "id", F.xxhash64("term").alias("term")
    ).agg(F.count("*").alias("tf"))
    suffix_window = Window.partitionBy("doc", is_bug).orderBy(
        F.desc_nulls_last("n_pairs"), "term"
    )
    sum_of_squares = F.sum(F.col("tf") * F.col("tf"))
    doc_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return materialize(
        lookup_join(counts, shared_terms, "term", "left")
        .withColumns(
            {
                "rest": sum_of_squares.over(suffix_window),
                "norm2": sum_of_squares.over(doc_window),
            }
        )
        .filter(F.col("n_pairs").isNotNull())
        .groupBy("doc", is_bug, "id", "norm2")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_ENTRY)), asc=False).alias("entries"),
            _signature(),
        )
    )


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated vectors and a mapping from each query's ``doc`` to its representative (``stand_in``).

    Among bugs with identical entries the smallest norm scores best; the second is kept in case the first is the query.
    Queries with identical entries and norm have the same match, unless their own id excludes a bug.
    """
    hashed_bugs = vectors.filter("is_bug").withColumn("alike", F.xxhash64("entries"))
    bugs = top_per_group(hashed_bugs, ["alike"], ["norm2", "id"], 2, "rank").select(
        *vectors.columns
    )
    queries = (
        vectors.filter(~F.col("is_bug"))
        .join(bugs.select("id", F.col("id").alias("ruled_out")), "id", "left")
        .withColumn("stand_in", F.xxhash64("entries", "norm2", "ruled_out"))
    )
    representatives = top_per_group(queries, ["stand_in"], ["doc"], 1, "rank")
    rekeyed = representatives.withColumns(
        {"doc": F.col("stand_in"), "id": F.col("ruled_out")}
    )
    return materialize(bugs.union(rekeyed.select(*vectors.columns))), queries.select(
        "doc", "stand_in"
    )


def _signature() -> Column:
    """Aggregate terms into 64-bit masks: one for term presence, then one per bit of the quantized term weights."""
    term_bit = F.expr("shiftleft(1L, int(term & 63))")
    weight = F.floor(F.col("tf") * F.col("tf") / F.col("norm2") * (2**SHARE_DIGITS - 1))
    weight_masks = (
        F.bit_or(term_bit * F.bit_get(weight, F.lit(bit)))
        for bit in range(SHARE_DIGITS)
    )
    return F.array(F.bit_or(term_bit), *weight_masks).alias("signature")


def _overlap_upper_bound(signature: Column, other: Column) -> Column:
    """Bound the shared fraction of a document's squared norm. Terms whose bit is unset in `other` cannot be shared."""
    absent_bits = F.bitwise_not(other[0])
    unshared = sum(
        F.bit_count(signature[bit + 1].bitwiseAND(absent_bits)) * 2**bit
        for bit in range(SHARE_DIGITS)
    )
    return 1 - unshared / (2**SHARE_DIGITS - 1)


def _extend_paths(states: DataFrame) -> DataFrame:
    """Extend each path by every later term that leaves enough reach, and by a sentinel for no more shared terms.

    On a terminated path, bugs with the same counts differ only in norm, so the smallest norm scores best.
    ``ending`` holds the hash of those counts for terminated paths and is null otherwise.
    """
    sentinel = F.struct(*(F.lit(0).cast("bigint").alias(name) for name in _ENTRY))
    suffix_norm2, term, tf = (F.col("step")[name] for name in _ENTRY)
    return materialize(
        states.select(
            "*", F.posexplode(F.array_append("entries", sentinel)).alias("pos", "step")
        )
        .withColumn("reach", (F.col("mass") + suffix_norm2) / F.col("norm2"))
        .filter(
            (F.col("pos") >= F.col("passed"))
            & (F.sqrt("reach") >= F.col("floor"))
            & (F.col("reach") > 0)
        )
        .withColumns(
            {
                "ending": F.when(tf == 0, F.col("counts")),
                "path": F.xxhash64("path", term),
                "counts": F.xxhash64("counts", tf),
                "mass": F.col("mass") + tf * tf,
                "passed": F.col("pos") + 1,
            }
        )
        .select(*_PATH_STATE, "is_bug", "id", "reach", "ending", "signature", "is_long")
    )


def _select_bug_columns(paths: DataFrame, *extra_columns: str) -> DataFrame:
    prefixed_columns = (
        F.col(name).alias(f"bug_{name}") for name in ("reach", "signature")
    )
    return paths.select(
        "path", F.col("id").alias("bug"), *prefixed_columns, *extra_columns
    )


def _top_candidates(bug_paths: DataFrame, width: int) -> DataFrame:
    """Return the top `width` + 1 bugs by reach on each open path, and the top two for each ``ending``.

    Candidates are emitted once for short queries and once for long queries, distinguished by ``is_long``.
    """
    ranked = top_per_group(
        bug_paths, ["path", "ending"], [F.desc("reach"), "id"], width + 1, "rank"
    )
    candidates = materialize(
        _select_bug_columns(
            ranked.filter(F.col("ending").isNull() | (F.col("rank") <= 2)), "rank"
        )
    )
    max_rank = F.when(F.col("is_long"), min(width, LONG_WIDTH)).otherwise(width) + 1
    replicated = candidates.withColumn(
        "is_long", F.explode(F.lit([False, True]))
    ).filter(F.col("rank") <= max_rank)
    return replicated.withColumn("is_last", F.col("rank") == max_rank)


def _can_meet_threshold() -> Column:
    return F.sqrt(F.col("reach") * F.col("bug_reach")) >= F.col("floor")


def _find_unresolved_paths(
    query_paths: DataFrame, last_candidates: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the paths on which a bug not yet compared could still beat the query's best match."""
    return materialize(
        lookup_join(query_paths, last_candidates, _MEETING)
        .join(matches.select("doc", "cosine"), "doc", "left")
        .withColumn(
            "floor", F.coalesce(F.col("cosine") + TIE_TOLERANCE, F.col("floor"))
        )
        .filter(_can_meet_threshold())
        .select(*query_paths.columns)
    )


def _match_top_candidates(
    paths: DataFrame, vectors: DataFrame, width: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return each query's best match among its top candidates, and both sides of the unresolved paths (or None)."""
    query_paths = paths.filter(~F.col("is_bug"))
    bug_paths = paths.filter("is_bug")
    candidates = _top_candidates(bug_paths, width)
    matches = materialize(
        _best_matches(
            _promising(lookup_join(query_paths, candidates, _MEETING)), vectors
        )
    )
    unresolved = _find_unresolved_paths(
        query_paths, candidates.filter("is_last"), matches
    )
    if unresolved.isEmpty():
        return matches, None
    return matches, unresolved.unionByName(
        lookup_join(
            bug_paths, unresolved.select("path").distinct(), "path", "left_semi"
        )
    )


def _search_short(
    paths: DataFrame | None, vectors: DataFrame, width: int
) -> list[DataFrame]:
    """Extend the paths of short documents one term at a time and return the improved matches from each iteration."""
    results = []
    while paths is not None:
        extended = _extend_paths(
            paths.filter(~F.col("is_long")).select(*_PATH_STATE).join(vectors, "doc")
        )
        matches, paths = _match_top_candidates(extended, vectors, width)
        results.append(matches)
    log.info("Nearest bugs found on paths of up to %d terms", 1 + len(results))
    return results


def _search_long(
    paths: DataFrame, vectors: DataFrame, min_cosine: float, split_up_to: int
) -> list[DataFrame]:
    """Return the best matches between the queries and bugs on `paths` where at least one document is long."""
    long_paths = paths.filter("is_long")
    if long_paths.isEmpty():
        return []
    matches, deferred = _match_short_to_long(
        paths.filter(~F.col("is_long")),
        _long_to_short_paths(long_paths, vectors, split_up_to),
        vectors,
    )
    thresholds = (
        long_paths.groupBy("doc")
        .agg(F.min("floor").alias("floor"))
        .unionByName(deferred)
    )
    score = partial(_best_matches, vectors=vectors)
    return [
        matches,
        *search_by_direction(vectors.join(thresholds, "doc"), min_cosine, score),
    ]


def _long_to_short_paths(
    long_paths: DataFrame, vectors: DataFrame, split_up_to: int
) -> DataFrame:
    """Return the paths on which a long document can match a short one, which shares at most `split_up_to` terms."""
    squares = F.sort_array(F.transform("entries.tf", lambda tf: tf * tf), asc=False)
    max_overlap = (array_sum(F.slice(squares, 1, split_up_to)) / F.col("norm2")).alias(
        "heaviest"
    )
    bounded = long_paths.join(
        vectors.filter("is_long").select("doc", max_overlap), "doc"
    )
    return bounded.withColumn("reach", F.least("reach", "heaviest")).filter(
        F.sqrt("reach") >= F.col("floor")
    )


def _match_short_to_long(
    short_paths: DataFrame, long_paths: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the best short-to-long matches, and ``(doc, floor)`` for short documents with too many candidates."""
    is_bug = F.col("is_bug")
    # Rehash the join key so short queries join only to long bugs, and short bugs only to long queries.
    short_paths, long_paths = (
        side.withColumn("path", F.xxhash64("path", is_bug == F.col("is_long")))
        for side in (short_paths, long_paths)
    )
    path_counts = lookup_join(
        short_paths.select("doc", "path", "floor"),
        materialize(long_paths.groupBy("path").count()),
        "path",
    )
    candidate_counts = path_counts.groupBy("doc").agg(
        F.min("floor").alias("floor"), F.sum("count").alias("load")
    )
    deferred = materialize(
        candidate_counts.filter(F.col("load") > DIRECT_MEETINGS).drop("load")
    )

    # The bounds are symmetric, so treat the long document as the bug side until the pair is scored.
    long_candidates = _select_bug_columns(
        long_paths.withColumnsRenamed({"doc": "long_doc", "floor": "long_floor"}),
        "long_doc",
        "long_floor",
    )
    candidate_pairs = lookup_join(
        lookup_join(short_paths, deferred.select("doc"), "doc", "left_anti"),
        long_candidates,
        "path",
    )
    pairs = _promising(
        candidate_pairs.withColumn("floor", F.greatest("floor", "long_floor"))
    ).select(
        F.when(is_bug, F.col("long_doc")).otherwise(F.col("doc")).alias("doc"),
        F.when(is_bug, F.col("id")).otherwise(F.col("bug")).alias("bug"),
        "floor",
    )
    return materialize(_best_matches(pairs, vectors)), deferred


def _promising(meetings: DataFrame) -> DataFrame:
    query_sig = F.col("signature")
    bug_sig = F.col("bug_signature")
    may_match = _can_meet_threshold() & (
        F.sqrt(
            _overlap_upper_bound(query_sig, bug_sig)
            * _overlap_upper_bound(bug_sig, query_sig)
        )
        >= F.col("floor")
    )
    return meetings.filter(may_match & ~F.col("id").eqNullSafe(F.col("bug")))


def _best_matches(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return ``(doc, bug, cosine)`` for each query's best candidate, if it meets the query's threshold (``floor``).

    Queries are partitioned into blocks, so a bug's terms are shuffled once per block that needs them, not per pair.
    """
    pairs = materialize(candidates.select("doc", "bug", "floor").distinct())
    n_blocks = task_count(vectors)
    block = F.pmod("doc", F.lit(n_blocks)).cast("int").alias("block")
    vector_columns = (
        "norm2",
        F.col("entries.term").alias("terms"),
        F.col("entries.tf").alias("tfs"),
    )
    thresholds = pairs.groupBy("doc").agg(F.min("floor").alias("floor"))
    queries = (
        vectors.filter(~F.col("is_bug"))
        .select("doc", block, *vector_columns)
        .join(thresholds, "doc")
    )
    queries_by_bug = pairs.groupBy("bug", block).agg(
        F.collect_list("doc").alias("docs")
    )
    bugs = (
        vectors.filter("is_bug")
        .select(F.col("id").alias("bug"), *vector_columns)
        .join(queries_by_bug, "bug")
    )
    blocks = queries.unionByName(bugs, allowMissingColumns=True).repartitionById(
        n_blocks, "block"
    )
    queries_first = blocks.sortWithinPartitions(F.isnotnull("docs"))
    return _best_per_probe(
        queries_first.mapInArrow(score_pairs, "doc bigint, bug bigint, cosine double")
    )


def _best_per_probe(scored: DataFrame) -> DataFrame:
    best = F.min(F.struct(-F.col("cosine"), "bug", "cosine"))
    return (
        scored.groupBy("doc")
        .agg(best.alias("best"))
        .select("doc", "best.bug", "best.cosine")
    )
