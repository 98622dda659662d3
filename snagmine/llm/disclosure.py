"""Find terms that disclose an entity with an exact overlap join on their texts, using only DataFrame functions.

Pairing every entity in a text with every term is quadratic for texts such as address lists. Three lossless pruning
steps avoid this:

* Each term is first scored against its *seed candidates*: the entity that occurs in exactly the same texts, and the
  one most often adjacent to it. A seed that occurs in all of the term's texts gives a lower bound, so only higher
  thresholds still need to be searched. For a name and its address, no higher threshold remains.
* The threshold implies a minimum overlap, which allows *prefix filtering*. A term is joined only within a prefix of
  its texts, those with the fewest entities, since an entity absent from the prefix cannot reach the minimum overlap in
  the rest (Chaudhuri et al., "A primitive operator for similarity joins in data cleaning", 2006).
* Set sizes, text bitmasks and the overlap within the prefix prune most of those pairs before exact counting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snagmine.operators.lookup import lookup_join
from snagmine.scratch import materialize

PAIR = ["entity_group", "term_group"]
ENTITY = ["entity_group", "n_entity", "entity_mask"]
# A text's term and entity groups are paired in BLOCK x BLOCK tiles. This affects only how work is distributed.
BLOCK = 256
# Texts are tiered by the log2 of their entity count, then hashed into this many buckets. This bounds the number of
# tiers, so a term's prefix can be found without sorting its texts.
SLICES = 1024
ROUNDING = 1e-9


def disclosure(
    n_both: Column, n_term: Column, n_entity: Column, n_documents: int
) -> Column:
    """Return pointwise mutual information over the entity's self-information; null for an entity in every document."""
    return 1 - F.try_divide(F.log(n_term / n_both), F.log(n_documents / n_entity))


def may_disclose(
    n_both: Column, n_entity: Column, threshold: Column | float, n_documents: int
) -> Column:
    """Check whether a term in ``n_term`` documents reaches `threshold` with this overlap. Borderline cases pass."""
    self_information = F.log(n_documents / n_entity)
    return (
        F.log(n_both / F.col("n_term")) + self_information * (1 - threshold)
        >= -ROUNDING
    )


def text_bitmask(text: str) -> Column:
    """Aggregate a column of text hashes into a 64-bit mask, where each hash sets one bit."""
    return F.bit_or(F.expr(f"shiftleft(1L, int({text} & 63))"))


def find_disclosing_pairs(
    terms: DataFrame,
    entities: DataFrame,
    adjacent: DataFrame,
    n_documents: int,
    thresholds: Sequence[float],
    min_texts: int,
) -> DataFrame:
    """Return ``(entity_group, term_group, disclosure, n_texts)`` for pairs that reach the lowest threshold.

    `thresholds` must be ascending. `terms` is ``(text, term_group, holders, n, n_term)``, where ``n`` counts the
    documents with that text and ``holders`` is the entity group with the same documents, if any. `entities` has
    ``text`` and the `ENTITY` columns. `adjacent` has the `ENTITY` columns, an adjacent ``term_group`` and a ``count``.

    A pair that is adjacent or shares at least `min_texts` texts is omitted only if a returned pair sharing at least
    `min_texts` texts reaches the same threshold for the same term and covers all of that term's texts.
    """
    magnitudes = entities.groupBy("text").agg(
        F.floor(F.log2(F.count("*"))).alias("magnitude")
    )
    tier = F.col("magnitude") * SLICES + F.pmod("text", F.lit(SLICES))
    postings = materialize(terms.join(magnitudes, "text").withColumn("tier", tier))

    seed_scores = materialize(
        _counted(
            _seed_candidate_pairs(postings, entities, adjacent),
            postings,
            entities,
            n_documents,
        )
    )
    prefixes = materialize(
        _prefix_filter_bounds(postings, seed_scores, n_documents, thresholds, min_texts)
    )
    with_bounds = lookup_join(
        postings.select("text", "term_group", "n", "tier"), prefixes, "term_group"
    )
    cooccurrences = _join_cooccurrences(
        with_bounds.filter(F.col("tier") <= F.col("last_tier")), entities
    )
    adjacent_pairs = lookup_join(
        adjacent.select(*ENTITY, "term_group"), prefixes, "term_group"
    )
    candidates = _possible(
        cooccurrences.unionByName(adjacent_pairs, allowMissingColumns=True), n_documents
    )

    scores = seed_scores.union(
        _counted(materialize(candidates), postings, entities, n_documents)
    )
    return scores.filter(F.col("disclosure") >= thresholds[0]).select(
        *PAIR, "disclosure", "n_texts"
    )


def _seed_candidate_pairs(
    postings: DataFrame, entities: DataFrame, adjacent: DataFrame
) -> DataFrame:
    same_text_pairs = postings.select(
        F.col("holders").alias("entity_group"), "term_group"
    ).distinct()
    top_adjacent = adjacent.groupBy("term_group").agg(
        F.max(F.struct("count", "entity_group")).alias("closest")
    )
    adjacent_pairs = top_adjacent.select("closest.entity_group", "term_group")
    matched_pairs = same_text_pairs.join(
        entities.select("entity_group").distinct(), "entity_group"
    )
    return materialize(matched_pairs.union(adjacent_pairs).distinct())


def _counted(
    pairs: DataFrame, postings: DataFrame, entities: DataFrame, n_documents: int
) -> DataFrame:
    """Compute each pair's exact overlap and disclosure score by looking up its entity in every text of its term."""
    cooccurrences = lookup_join(postings, pairs, "term_group").join(
        entities, ["text", "entity_group"]
    )
    return cooccurrences.groupBy(*PAIR).agg(
        disclosure(F.sum("n"), F.max("n_term"), F.max("n_entity"), n_documents).alias(
            "disclosure"
        ),
        F.count("*").alias("n_texts"),
    )


def _prefix_filter_bounds(
    postings: DataFrame,
    seed_scores: DataFrame,
    n_documents: int,
    thresholds: Sequence[float],
    min_texts: int,
) -> DataFrame:
    """Return each unresolved term's next ``threshold``, its prefix's ``last_tier``, and the document count past it."""
    tiers = postings.groupBy("term_group", "n_term", "tier").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("texts"),
        text_bitmask("text").alias("mask"),
    )
    seeds_by_term = seed_scores.filter(F.col("n_texts") >= min_texts).groupBy(
        "term_group"
    )
    best_seeds = seeds_by_term.agg(
        F.max(F.struct("n_texts", "disclosure")).alias("proven")
    )

    term_window = Window.partitionBy("term_group")
    suffix = term_window.orderBy(F.desc("tier"))
    lower_bound = F.when(
        F.col("proven.n_texts") == F.sum("texts").over(term_window),
        F.col("proven.disclosure"),
    )
    threshold = F.coalesce(
        *(F.when(F.zeroifnull("reached") < level, float(level)) for level in thresholds)
    )
    cumulative = tiers.join(best_seeds, "term_group", "left").withColumns(
        {
            "reached": lower_bound,
            "n_onward": F.sum("n").over(suffix),
            "texts_onward": F.sum("texts").over(suffix),
        }
    )
    can_reach_threshold = may_disclose(
        F.col("n_onward"), F.col("n_onward"), F.col("threshold"), n_documents
    )
    in_prefix = can_reach_threshold & (F.col("texts_onward") >= min_texts)
    bounds = (
        cumulative.withColumn("threshold", threshold)
        .groupBy("term_group", "n_term", "threshold")
        .agg(
            F.max(F.when(in_prefix, F.col("tier"))).alias("last_tier"),
            F.sum(F.when(in_prefix, 0).otherwise(F.col("n"))).alias("n_beyond"),
            F.sum("n").alias("n_nearby"),
            F.bit_or("mask").alias("term_mask"),
        )
    )
    return bounds.filter(
        may_disclose(
            F.col("n_nearby"), F.col("n_nearby"), F.col("threshold"), n_documents
        )
    )


def _join_cooccurrences(terms: DataFrame, entities: DataFrame) -> DataFrame:
    """Cross join entities and terms within each text, in tiles so that large texts are spread across all tasks."""

    def split_into_blocks(df: DataFrame, name: str) -> DataFrame:
        row_struct = F.struct(*df.drop("text").columns)
        grouped = df.groupBy("text").agg(
            F.sort_array(F.collect_list(row_struct)).alias("all")
        )
        starts = F.sequence(F.lit(1), F.size("all"), F.lit(BLOCK))
        return grouped.select(
            "text",
            F.explode(F.transform(starts, lambda i: F.slice("all", i, BLOCK))).alias(
                name
            ),
        )

    tiles = split_into_blocks(terms, "terms").join(
        split_into_blocks(entities, "entities"), "text"
    )
    partitioned = tiles.repartition(terms.sparkSession.sparkContext.defaultParallelism)
    return (
        partitioned.select("terms", F.inline("entities"))
        .select("*", F.inline("terms"))
        .drop("terms")
    )


def _possible(meetings: DataFrame, n_documents: int) -> DataFrame:
    """Return the candidate pairs whose upper bound on overlap is enough to reach their threshold."""

    def can_reach_threshold(max_overlap: Column) -> Column:
        return may_disclose(
            F.least(max_overlap, "n_entity"),
            F.col("n_entity"),
            F.col("threshold"),
            n_documents,
        )

    min_missing = F.bit_count(
        F.col("term_mask").bitwiseAND(F.bitwise_not("entity_mask"))
    )
    candidates = meetings.filter(can_reach_threshold(F.col("n_nearby") - min_missing))
    prefix_overlaps = candidates.groupBy(
        *PAIR, "n_term", "n_entity", "threshold", "n_beyond"
    ).agg(F.sum("n").alias("n"))
    return prefix_overlaps.filter(
        can_reach_threshold(F.zeroifnull("n") + F.col("n_beyond"))
    ).select(*PAIR)
