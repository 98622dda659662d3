"""Detect benchmark passages that have leaked into a training corpus, using only DataFrame functions.

Each item is split into sliding windows of `window_words` words, and a shorter item forms a single window. Windows are
looked up in a `PhraseIndex`, which is built once and can be reused across benchmarks. Windows shared by several items
are deduplicated before the search.

A benchmark has the columns ``item_id`` and ``text``; extra columns are ignored. Items with null text or no words yield
no windows. Rows with the same id form one item. Rows with a null id are still matched, but are attributed to no item.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.functions.arrays import let
from snagmine.llm.frames import run_phase, clean_text
from snagmine.llm.phrase_index import PhraseIndex, find_phrases, index_term, split_words
from snagmine.operators.lookup import lookup_join
from snagmine.scratch import materialize

WINDOW_WORDS = 10
# Maximum number of extra words within a proximity match, to catch lightly edited copies.
SLOP = 2


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``(item_id, item_start, terms, phrase)`` for each window, where ``phrase`` is a hash of ``terms``."""
    if window_words < 1:
        raise ValueError("window_words must be positive")

    def build_windows(terms: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(terms) - window_words + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(terms, start, window_words))

    exploded = F.posexplode(
        let(
            F.transform(split_words(F.col("text")), lambda word: index_term(word)),
            build_windows,
        )
    )
    windows = benchmark.select("item_id", clean_text()).select(
        "item_id", exploded.alias("item_start", "terms")
    )
    return windows.filter(F.size("terms") > 0).withColumn("phrase", F.xxhash64("terms"))


def find_leaks(
    index: PhraseIndex,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP
) -> DataFrame:
    """Return ``(doc_id, start, end, item_id, item_start, n_skipped)`` for every match of a benchmark window.

    Positions are zero-based word offsets, and ``end`` is exclusive. ``n_skipped`` is the number of extra words within
    the match, or 0 if it is exact. Duplicate documents yield duplicate rows. An empty index or benchmark yields none.
    """
    windows, matches = _search_benchmark_windows(index, benchmark, window_words, slop)
    with_items = lookup_join(
        matches, materialize(windows.drop("terms").distinct()), "phrase"
    )
    with_documents = lookup_join(with_items, index.documents, "doc")
    return with_documents.select(
        "doc_id", "start", "end", "item_id", "item_start", "n_skipped"
    )


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, n_near, item_ids)`` for each indexed row, or no rows for an empty index.

    ``n_hit`` counts the words covered by exact matches, and ``item_ids`` is the sorted list of their items. ``n_near``
    counts the words covered only by proximity matches. Both counts are zero and the list is empty if the document is
    uncontaminated, its text is null, or the benchmark is empty.
    """
    windows, matches = _search_benchmark_windows(index, benchmark, window_words, slop)
    is_exact = F.col("n_skipped") == 0
    positions = matches.select(
        "doc",
        "n_skipped",
        F.explode(F.sequence("start", F.col("end") - 1)).alias("pos"),
    )
    matched_words = positions.groupBy("doc", "pos").agg(
        F.min("n_skipped").alias("n_skipped")
    )
    hits = matched_words.groupBy("doc").agg(
        F.count_if(is_exact).alias("n_hit"), F.count_if(~is_exact).alias("n_near")
    )

    exact = lookup_join(
        matches.filter(is_exact).select("doc", "phrase"),
        windows.select("phrase", "item_id"),
        "phrase",
    )
    matched_items = exact.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return index.documents.join(
        hits.join(matched_items, "doc", "left"), "doc", "left"
    ).select(
        "doc_id",
        "n_words",
        *(F.zeroifnull(name).alias(name) for name in ("n_hit", "n_near")),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def _search_benchmark_windows(
    index: PhraseIndex, benchmark: DataFrame, window_words: int, slop: int
) -> tuple[DataFrame, DataFrame]:
    windows = materialize(benchmark_windows(benchmark, window_words))
    phrases = windows.select("phrase", "terms").distinct()
    return windows, run_phase(
        benchmark.sparkSession, lambda: find_phrases(index, phrases, slop)
    )
