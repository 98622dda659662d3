"""Positional inverted index with phrase and proximity search, implemented with DataFrame functions only.

As in a search engine, the index is sharded by document: each task sorts its own postings by term and materializes
them, so building the index requires no shuffle. Terms are compared by their 64-bit hashes.

A phrase matches where the posting lists of all its terms intersect after subtracting each term's offset in the phrase.
The search first intersects the lists of each phrase's two rarest terms. Lists of more frequent terms are then filtered
to the remaining regions, so postings for a word like "the" are never joined to every phrase that contains it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.functions.arrays import evaluate_once
from snagmine.llm.frames import ascii_lower, repartition_if_small, clean_text
from snagmine.operators.lookup import fits_broadcast, lookup_join
from snagmine.operators.numbering import top_per_group
from snagmine.scratch import materialize

# Matches runs of ASCII letters, ASCII digits and any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Posting lists are joined on regions of 2^5 words within a document. This affects performance only.
REGION_BITS = 5


@dataclass(frozen=True)
class PhraseIndex:
    """Wrapper for a materialized ``(term, doc, pos, doc_id)`` table, which can be saved, reloaded and wrapped again.

    ``doc`` is a surrogate key for each indexed row. A document ends with a null-term entry that stores its ``doc_id``.
    """

    entries: DataFrame

    @property
    def postings(self) -> DataFrame:
        """Return ``(term, doc, pos)`` for every word, where ``pos`` is the zero-based word position."""
        return self.entries.filter(F.isnotnull("term")).select("term", "doc", "pos")

    @property
    def documents(self) -> DataFrame:
        """Return ``(doc, doc_id, n_words)`` for every indexed row."""
        return self.entries.filter(F.isnull("term")).select(
            "doc", "doc_id", F.col("pos").cast("long").alias("n_words")
        )


def split_words(text: Column) -> Column:
    """Tokenize text into words without normalizing them."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def index_term(word: Column) -> Column:
    """Hash a word to its index key, ignoring ASCII case."""
    return F.xxhash64(ascii_lower(word))


def build_phrase_index(documents: DataFrame) -> PhraseIndex:
    """Index every word of each ``(doc_id, text)`` row, regardless of text length. Other columns are ignored.

    Null or empty text produces no postings. Each row is a separate document, including duplicates and rows with a
    null id. Empty input produces an empty index.
    """
    texts = repartition_if_small(documents.select("doc_id", clean_text())).withColumn(
        "doc", F.monotonically_increasing_id()
    )
    exploded_words = F.posexplode(
        F.array_append(split_words(F.col("text")), None)
    ).alias("pos", "word")
    word = F.col("word")
    entries = texts.select("doc", "doc_id", exploded_words).select(
        F.when(word.isNotNull(), index_term(word)).alias("term"),
        "doc",
        "pos",
        F.when(word.isNull(), F.col("doc_id")).alias("doc_id"),
    )
    return PhraseIndex(materialize(entries.sortWithinPartitions("term")))


def find_phrases(index: PhraseIndex, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return ``(phrase, doc, start, end, n_skipped)`` for each in-order match of a ``(phrase, terms)`` row.

    ``phrase`` is a unique key and ``terms`` is an array of `index_term` values; an empty array matches nothing. A match
    may skip up to `slop` words in total. ``n_skipped`` is the number skipped, so 0 means an exact match. One row is
    returned per ``start``, with the earliest ``end`` (exclusive). Matches may overlap.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    phrases = materialize(
        phrases.select("phrase", "terms", F.size("terms").alias("n_terms"))
    )
    phrase_terms = phrases.select(
        "phrase", F.posexplode("terms").alias("offset", "term")
    )
    query_terms = materialize(phrase_terms.select("term").distinct())
    term_counts = materialize(
        lookup_join(
            index.postings.groupBy("term").count(), query_terms, "term", "left_semi"
        )
    )
    candidates = materialize(
        _find_candidates(
            index, _rarest_term_pairs(phrase_terms, term_counts), term_counts, slop
        )
    )
    return _match_in_order(
        _collect_candidate_hits(index, candidates, phrases, term_counts, slop), slop
    )


def _regions(first_pos: Column, last_pos: Column) -> Column:
    """Explode into one row per region overlapping the positions from `first_pos` to `last_pos`, inclusive."""
    return F.explode(
        F.sequence(
            F.shiftright(first_pos, REGION_BITS), F.shiftright(last_pos, REGION_BITS)
        )
    )


def _rarest_term_pairs(phrase_terms: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return each phrase's two rarest terms as ``(phrase, term, offset, second, gap)``, if the rarest is in the index.

    ``gap`` is the second term's offset relative to the first. A single-term phrase pairs its term with itself.
    """
    with_counts = lookup_join(phrase_terms, term_counts, "term", "left")
    rarest = top_per_group(
        with_counts, ["phrase"], [F.asc_nulls_first("count"), "offset"], 2, "rank"
    )
    ranked_term = F.struct("rank", "term", "offset", "count")
    pairs = (
        rarest.groupBy("phrase")
        .agg(F.min(ranked_term).alias("a"), F.max(ranked_term).alias("b"))
        .filter(F.isnotnull("a.count"))
    )
    gap = F.col("b.offset") - F.col("a.offset")
    return materialize(
        pairs.select(
            "phrase",
            "a.term",
            "a.offset",
            F.col("b.term").alias("second"),
            gap.alias("gap"),
        )
    )


def _find_candidates(
    index: PhraseIndex, pairs: DataFrame, term_counts: DataFrame, slop: int
) -> DataFrame:
    """Return ``(phrase, doc, origin)`` where the two rarest terms match. An exact match would start at ``origin``.

    Postings are shifted once per distinct gap rather than once per phrase, and joined by region to avoid hot keys.
    """
    term_gaps = materialize(pairs.select("term", "gap").distinct())
    target = F.col("pos") + F.col("gap")
    min_pos = target - slop * (F.col("gap") < 0).cast("int")
    max_pos = target + slop * (F.col("gap") > 0).cast("int")
    shifted = lookup_join(
        index.postings, term_gaps, "term", frequencies=term_counts
    ).withColumn("region", _regions(min_pos, max_pos))

    second_terms = materialize(pairs.select(F.col("second").alias("term")).distinct())
    second_postings = lookup_join(
        index.postings, second_terms, "term", "left_semi", frequencies=term_counts
    ).toDF("second", "doc", "at")
    joined = shifted.join(
        second_postings.withColumn("region", F.shiftright("at", REGION_BITS)),
        ["doc", "region"],
    )
    pair_matches = joined.filter(F.col("at").between(min_pos, max_pos))
    candidates = lookup_join(
        materialize(pair_matches.select("term", "gap", "second", "doc", "pos")),
        pairs,
        ["term", "gap", "second"],
    )
    return candidates.select(
        "phrase", "doc", (F.col("pos") - F.col("offset")).alias("origin")
    ).distinct()


def _collect_candidate_hits(
    index: PhraseIndex,
    candidates: DataFrame,
    phrases: DataFrame,
    term_counts: DataFrame,
    slop: int,
) -> DataFrame:
    """Collect each candidate's ``hits``: ``(offset, pos)`` for postings within `slop` of their expected position."""
    max_terms = phrases.agg(F.max("n_terms")).first()[0] or 1
    binned_candidates = candidates.withColumn(
        "region", F.shiftright("origin", REGION_BITS)
    )
    query_postings = lookup_join(
        index.postings,
        term_counts.select("term"),
        "term",
        "left_semi",
        frequencies=term_counts,
    )
    origin_regions = _regions(
        F.col("pos") - (max_terms - 1 + slop), F.col("pos") + slop
    )
    # A per-document region bitmask can still be broadcast when the candidates themselves are far too large.
    region_masks = materialize(
        binned_candidates.groupBy("doc").agg(
            F.bit_or(F.expr("shiftleft(1L, region & 63)")).alias("mask")
        )
    )
    if fits_broadcast(region_masks):
        with_masks = query_postings.join(F.broadcast(region_masks), "doc").withColumn(
            "region", origin_regions
        )
        nearby_postings = with_masks.filter(
            F.bit_get("mask", F.col("region").bitwiseAND(63)) == 1
        ).drop("mask")
    else:
        nearby_postings = query_postings.withColumn("region", origin_regions).join(
            binned_candidates, ["doc", "region"], "left_semi"
        )
    term_by_pos = F.map_from_entries(F.collect_list(F.struct("pos", "term")))
    regions = nearby_postings.groupBy("doc", "region").agg(term_by_pos.alias("at"))

    def find_term_hits(term: Column, offset: Column) -> Column:
        positions = F.sequence(
            F.col("origin") + offset - slop, F.col("origin") + offset + slop
        )
        hit_positions = F.filter(positions, lambda pos: F.col("at")[pos] == term)
        return F.transform(
            hit_positions,
            lambda pos: F.struct(offset.alias("offset"), pos.alias("pos")),
        )

    joined = lookup_join(binned_candidates, phrases, "phrase").join(
        regions, ["doc", "region"]
    )
    return joined.select(
        "phrase",
        "doc",
        "n_terms",
        evaluate_once(F.flatten(F.transform("terms", find_term_hits))).alias("hits"),
    )


def _match_in_order(candidate_hits: DataFrame, slop: int) -> DataFrame:
    """Match greedily from each hit of the first term, taking the earliest subsequent hit of each following term."""

    def extend_match(last_hit: Column, hit: Column) -> Column:
        return F.when(
            (hit["offset"] == last_hit["offset"] + 1) & (hit["pos"] > last_hit["pos"]),
            hit,
        ).otherwise(last_hit)

    with_first_hit = candidate_hits.withColumn(
        "first", F.explode(F.filter("hits", lambda hit: hit["offset"] == 0))
    )
    with_last_hit = with_first_hit.withColumn(
        "last", F.aggregate("hits", F.col("first"), extend_match)
    )
    start = F.col("first.pos")
    end = F.col("last.pos") + 1
    matches = with_last_hit.filter(F.col("last.offset") == F.col("n_terms") - 1).select(
        "phrase",
        "doc",
        start.alias("start"),
        end.alias("end"),
        (end - start - F.col("n_terms")).alias("n_skipped"),
    )
    return matches.filter(F.col("n_skipped") <= slop).distinct()
