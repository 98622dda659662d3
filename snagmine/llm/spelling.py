"""Group spelling variants: a rare word at edit distance 1 from a much more frequent word is treated as its variant.

Words of each length are indexed in a k-d tree over their letter counts. Its top levels are fitted to a sample and
partition the words into cells of bounded size. Each word is routed to its own cell, and as a query to every cell of the
same length or one shorter whose bounding box is within one edit. A task builds the rest of a cell's tree, searches it
and verifies letter order (`letter_trees`). The sample only affects load balancing, never the result.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmine.llm.frames import (
    ascii_lower,
    lottery,
    run_phase,
    repartition_if_small,
    clean_text,
)
from snagmine.llm.letter_trees import KdTree, WordTree, code_points, letter_counts
from snagmine.llm.tasks import local_indices, share
from snagmine.operators.lookup import lookup_join
from snagmine.scratch import RollingCheckpointer, materialize

# ASCII letters plus the Latin-1 range containing the accented letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
# Approximate maximum words per cell, reduced if it would leave tasks idle.
CELL_WORDS, LEAST_CELL_WORDS = 65_536, 512
# Maximum queries per task, as a multiple of the cell size.
QUERIES_PER_WORD = 6
# Words sampled per cell to fit the top tree levels, and the cap on total letters in the sample.
SAMPLE_PER_CELL = 64
MAX_SAMPLE_LETTERS = 8_000_000
HELD, AS_LONG, LONGER = range(3)
ROUTED_SCHEMA = "word string, n bigint, length int, tile bigint, side tinyint"
NEIGHBOUR_SCHEMA = "word string, n_near bigint, nearest string, nearest_n bigint"


def extract_words(documents: DataFrame, word_pattern: str = LETTERS) -> DataFrame:
    """Return ``(doc_id, word)`` for each match of `word_pattern` in the full text, with A-Z lowercased.

    Null and empty texts produce no rows, duplicate rows are each processed, and other columns are ignored.
    """
    texts = repartition_if_small(documents.select("doc_id", clean_text()))
    tokens = texts.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(word_pattern), 0)).alias("run"),
    )
    return tokens.select("doc_id", ascii_lower(F.col("run")).alias("word"))


def count_words(
    occurrences: DataFrame, *, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return ``(word, n)`` for non-null words with at least `min_length` code points and `min_count` occurrences."""
    eligible_words = occurrences.select("word").filter(
        F.length("word") >= max(min_length, 1)
    )
    return (
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_spellings(
    occurrences: DataFrame,
    *,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
    cell_words: int = CELL_WORDS,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word that `count_words` finds in `occurrences`.

    Two words are neighbours if they differ by exactly one code point insertion, deletion or substitution. A word's
    ``form`` is its most frequent neighbour (ties broken by code point order) if that is at least `min_ratio` times as
    frequent, and null otherwise. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    There is no maximum word length, other columns are ignored, and empty input produces empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    spark = occurrences.sparkSession
    words = run_phase(
        spark,
        lambda: count_words(occurrences, min_length=min_length, min_count=min_count),
    )
    has_form = F.col("nearest_n") >= F.col("n") * min_ratio
    word_forms = words.join(_find_neighbours(words, cell_words), "word", "left").select(
        "word",
        F.when(has_form, F.col("nearest")).alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(has_form, F.col("nearest_n")).alias("form_n"),
    )
    word_forms = materialize(word_forms)
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


@dataclass(frozen=True)
class CellPartitioner:
    """The top levels of the k-d tree for one word length. Each leaf is a cell.

    Letter counts cannot separate anagrams, so an oversized cell is hash-partitioned into shards. If a cell has too
    many queries, they are hash-partitioned into blocks. A tile is a (shard, block) pair.
    """

    alphabet: np.ndarray
    tree: KdTree
    n_shards: np.ndarray
    n_blocks: np.ndarray

    @classmethod
    def fit(cls, sample: list[str], longer_sample: list[str], per_cell: int) -> Self:
        """Fit a partitioner with about `per_cell` sampled words in each cell."""
        words = code_points(sample)
        alphabet = np.unique(words)
        tree, leaf_ids = KdTree.build(letter_counts(words, alphabet), per_cell)
        query_leaves = [
            tree.leaves_near(letter_counts(words, alphabet), may_raise=True).found
        ]
        if longer_sample:
            query_leaves.append(
                tree.leaves_near(
                    letter_counts(code_points(longer_sample), alphabet), may_raise=False
                ).found
            )
        n_indexed, n_queries = (
            np.bincount(ids, minlength=len(tree.dimension))
            for ids in (leaf_ids, np.concatenate(query_leaves))
        )
        n_shards = -(-n_indexed // per_cell)
        n_blocks = -(-n_queries // (QUERIES_PER_WORD * per_cell))
        return cls(alphabet, tree, n_shards, n_blocks)

    def tiles(
        self, words: np.ndarray, hashes: np.ndarray, side: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices into `words` and their target tiles for `side`. `hashes` select the shard or block."""
        matches = self.tree.leaves_near(
            letter_counts(words, self.alphabet), may_raise=side == AS_LONG
        )
        row, cell, _, _ = matches.take(matches.lowered < 0) if side == HELD else matches
        n_buckets, n_replicas = (
            (self.n_shards, self.n_blocks)
            if side == HELD
            else (self.n_blocks, self.n_shards)
        )
        replica = local_indices(n_replicas[cell])
        row = np.repeat(row, n_replicas[cell])
        cell = np.repeat(cell, n_replicas[cell])
        bucket = hashes[row] % n_buckets[cell]
        shard, block = (bucket, replica) if side == HELD else (replica, bucket)
        return row, (shard * self.n_blocks[cell] + block) * len(self.n_shards) + cell


def _fit_partitioners(
    words: DataFrame, cell_words: int, n_tasks: int
) -> dict[int, CellPartitioner]:
    n_words, n_letters = (
        total or 1 for total in words.agg(F.count("*"), F.sum(F.length("word"))).first()
    )
    cell_words = min(cell_words, max(n_words // n_tasks, LEAST_CELL_WORDS))
    sample_fraction = min(
        SAMPLE_PER_CELL / cell_words, MAX_SAMPLE_LETTERS / n_letters, 1
    )
    by_length = defaultdict(list)
    for word in (
        words.filter(lottery("word") < sample_fraction)
        .select("word")
        .toArrow()["word"]
        .to_pylist()
    ):
        by_length[len(word)].append(word)
    per_cell = max(round(cell_words * sample_fraction), 1)
    return {
        length: CellPartitioner.fit(sample, by_length.get(length + 1, []), per_cell)
        for length, sample in by_length.items()
    }


def _find_neighbours(words: DataFrame, cell_words: int) -> DataFrame:
    """Return the neighbour count and most frequent neighbour of each materialized word, as `NEIGHBOUR_SCHEMA`.

    Words without neighbours are omitted.
    """
    n_tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioners = share(
        words.sparkSession, _fit_partitioners(words, cell_words, n_tasks)
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            routed for batch in batches for routed in _route(batch, partitioners.value)
        )

    hashed = words.select(
        "word", "n", F.length("word").alias("length"), F.xxhash64("word").alias("draw")
    )
    # Tiles are small but compute-heavy, so fix the partition count to prevent size-based coalescing.
    tiles = (
        hashed.mapInArrow(route_batches, ROUTED_SCHEMA)
        .repartition(n_tasks, "length", "tile")
        .groupBy("length", "tile")
    )
    most_frequent = F.min(
        F.struct((-F.col("nearest_n")).alias("rarity"), "nearest", "nearest_n")
    ).alias("commonest")
    tile_results = tiles.applyInArrow(_search_tile, NEIGHBOUR_SCHEMA)
    merged = tile_results.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), most_frequent
    )
    return merged.select("word", "n_near", "commonest.nearest", "commonest.nearest_n")


def _route(
    words: pa.RecordBatch, partitioners: dict[int, CellPartitioner]
) -> Iterator[pa.RecordBatch]:
    """Route words to tiles. A length missing from the sample has few words, so it uses a single tile."""
    lengths = words["length"].to_numpy()
    for length in np.unique(lengths).tolist():
        group = words.filter(lengths == length)
        letters = code_points(group["word"].to_pylist())
        hashes = group["draw"].to_numpy()
        for side, target_length in (
            (HELD, length),
            (AS_LONG, length),
            (LONGER, length - 1),
        ):
            single_tile = np.arange(len(group)), np.zeros(len(group), np.int64)
            rows, tiles = (
                partitioners[target_length].tiles(letters, hashes, side)
                if target_length in partitioners
                else single_tile
            )
            partition_keys = {
                "length": np.full(len(rows), target_length, np.int32),
                "tile": tiles,
            }
            payload = {name: group[name].take(rows) for name in ("word", "n")}
            yield pa.record_batch(
                payload | partition_keys | {"side": np.full(len(rows), side, np.int8)}
            )


def _search_tile(tile: pa.Table) -> pa.Table:
    """Find the tile's word pairs at edit distance 1 and aggregate them to one row per matched word."""
    tile = tile.sort_by([("n", "descending"), ("word", "ascending")])
    sides = tile["side"].to_numpy()
    rows = {side: np.flatnonzero(sides == side) for side in np.unique(sides).tolist()}
    letters = {
        side: code_points(tile["word"].take(indices).to_pylist())
        for side, indices in rows.items()
    }
    n_neighbours = np.zeros(len(tile), np.int64)
    best_index = np.full(len(tile), len(tile))
    if HELD in rows:
        alphabet = np.unique(
            np.concatenate([words.ravel() for words in letters.values()])
        )
        tree = WordTree(letters.pop(HELD), alphabet)
        for side, queries in letters.items():
            query_indices, match_indices = tree.near_pairs(queries)
            endpoints = rows[side][query_indices], rows[HELD][match_indices]
            for src, dst in (endpoints, endpoints[::-1]):
                np.add.at(n_neighbours, src, 1)
                np.minimum.at(best_index, src, dst)
    has_neighbours = n_neighbours > 0
    most_frequent = tile.take(best_index[has_neighbours])
    columns = [
        tile["word"].filter(has_neighbours),
        n_neighbours[has_neighbours],
        most_frequent["word"],
        most_frequent["n"],
    ]
    return pa.table(columns, names=["word", "n_near", "nearest", "nearest_n"])


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for each word that has a form, using pointer jumping.

    Counts grow geometrically along a chain, so chain length is logarithmic, and each iteration doubles the stride.
    """
    checkpointer = RollingCheckpointer()
    edges = word_forms.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = checkpointer.store(
            lookup_join(edges, edges.toDF("root", "further"), "root", "left")
        )
        edges = next_hops.select("word", F.coalesce("further", "root").alias("root"))
        if next_hops.filter(F.isnotnull("further")).isEmpty():
            return edges
