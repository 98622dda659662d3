"""Pack tokenized documents into training sequences with little padding.

Each text is tokenized once and its token ids are materialized. Only a length histogram is collected to the driver,
where it determines the maximum chunk length and a cutting-stock plan of which lengths share a sequence. Each chunk is
then assigned to a sequence by its rank among chunks of the same rounded length.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snagmine.functions.arrays import nested_literal, collect_sorted_list
from snagmine.llm.bpe import ByteBpe
from snagmine.llm.cutting_stock import Plan, plan_sequences
from snagmine.llm.frames import repartition_if_small, clean_text
from snagmine.llm.tasks import (
    binary_array,
    map_column_batches,
    list_array,
    local_indices,
    share,
)
from snagmine.operators.numbering import number_rows
from snagmine.scratch import create_local_df, materialize

ID_TYPE = np.dtype("<u4")
# The plan rounds lengths up to this many significant bits: 384 sizes for 2,048 tokens, with about 0.4% padding.
SIZE_DIGITS = 7
PIECE_KEY = ["stored_id", "start"]
SLOTS = "size int, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint"


def cut_documents(
    documents: DataFrame, tokenizer: ByteBpe, separator_id: int, longest: int
) -> DataFrame:
    """Tokenize each text, append the separator and split the result into chunks of at most `longest` tokens.

    Returns ``(doc_id, start, length, doc_tokens, ids)``. ``ids`` is binary with four little-endian bytes per token id,
    the format that training data loaders memory-map.
    """
    shared_tokenizer = share(documents.sparkSession, tokenizer)

    def tokenize_and_chunk(batch: pa.Array) -> list:
        encoded = shared_tokenizer.value.encode(batch)
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        ids = np.insert(
            encoded.flatten().to_numpy().astype(ID_TYPE),
            np.cumsum(token_counts - 1),
            separator_id,
        )
        chunk_counts = -(-token_counts // longest)
        starts = np.repeat(
            np.cumsum(token_counts) - token_counts, chunk_counts
        ) + longest * local_indices(chunk_counts)
        return [
            token_counts,
            list_array(
                binary_array(ids, ID_TYPE.itemsize * np.append(starts, len(ids))),
                chunk_counts,
            ),
        ]

    texts = repartition_if_small(documents.select("doc_id", clean_text()))
    chunks = map_column_batches(
        texts, "text", tokenize_and_chunk, "doc_tokens bigint, pieces array<binary>"
    )
    return chunks.select(
        "doc_id", "doc_tokens", F.posexplode("pieces").alias("number", "ids")
    ).select(
        "doc_id",
        (F.col("number").cast("bigint") * longest).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
        "doc_tokens",
        "ids",
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: ByteBpe,
    *,
    separator_id: int,
    capacity: int = 2048,
    max_padding_ratio: float = 0.02,
    payload: Sequence[Column | str] = ("ids",),
) -> DataFrame:
    """Split ``(doc_id, text)`` rows into token chunks and assign each chunk to a sequence.

    Returns ``(doc_id, start, length, doc_tokens, *payload, sequence_id, offset)``. Sequence ids start at 0, and each
    sequence's chunks are contiguous from offset 0. Only documents longer than `capacity` are split, unless padding
    would exceed `max_padding_ratio`; then the maximum chunk length is halved until the limit is met. `payload` lists
    the output columns derived from each chunk's ``ids``.

    A null or empty text produces one chunk containing only the separator. Every row is packed, including duplicates
    and rows with a null id. Chunks of equal size are ranked by id, other columns are ignored, and empty input gives
    empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    initial_chunks = cut_documents(documents, tokenizer, separator_id, capacity)
    materialized = materialize(
        initial_chunks.withColumn("stored_id", F.monotonically_increasing_id())
    )
    max_length, sizes, plan = choose_max_piece_length(
        dict(materialized.groupBy("length").count().collect()),
        capacity,
        max_padding_ratio,
    )

    chunks = _split_long_pieces(materialized, max_length)
    size = nested_literal(
        [_round_up_length(length, capacity) for length in range(capacity + 1)],
        "array<int>",
    )[F.col("length")]
    assignments = _place(
        chunks.select(*PIECE_KEY, "doc_id", "length", size.alias("size")),
        _allocate_slots(sizes, plan),
    )
    payload_df = chunks.select(
        "stored_id", "doc_id", "start", "length", "doc_tokens", *payload
    )
    return payload_df.join(assignments, PIECE_KEY).select(
        *payload_df.columns[1:], "sequence_id", "offset"
    )


def choose_max_piece_length(
    histogram: Mapping[int, int], capacity: int, max_padding_ratio: float
) -> tuple[int, np.ndarray, Plan]:
    """Return the maximum chunk length, the rounded chunk sizes and their packing plan.

    The length starts at `capacity` and is halved until it reaches 1 or padding is within `max_padding_ratio`, allowing
    one extra sequence.
    """
    max_length = capacity
    while True:
        size_counts = Counter()
        for length, n in histogram.items():
            n_full_chunks, remainder = divmod(length, max_length)
            size_counts[_round_up_length(max_length, capacity)] += n * n_full_chunks
            size_counts[_round_up_length(remainder, capacity)] += n * (remainder > 0)
        sizes, demand = (
            np.array(sorted((+size_counts).items()), np.int64).reshape(-1, 2).T
        )
        plan = plan_sequences(sizes, demand, capacity)
        n_nonfinal_sequences = sum(count for _, count in plan) - 1
        if (
            max_length == 1
            or sizes @ demand
            >= (1 - max_padding_ratio) * n_nonfinal_sequences * capacity
        ):
            return max_length, sizes, plan
        max_length //= 2


def assemble_sequences(
    chunks: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate the chunks from `pack_documents` into ``(sequence_id, n_tokens, offsets, ids)`` rows.

    ``offsets`` holds each chunk's start position, for building attention masks. ``ids`` is padded to `capacity` unless
    the token count is a power of two. Empty input gives empty output.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
        F.aggregate(
            collect_sorted_list(F.col("ids"), F.col("offset")),
            F.lit(b""),
            lambda acc, x: F.concat(acc, x),
        ).alias("ids"),
    )
    padded_ids = F.rpad(
        "ids", capacity * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )


def _split_long_pieces(chunks: DataFrame, longest: int) -> DataFrame:
    offset = F.col("skipped")
    bytes_per_id = ID_TYPE.itemsize
    split_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length").cast("int") - 1, F.lit(longest))
    )
    return chunks.withColumn("skipped", split_offsets).withColumns(
        {
            "start": F.col("start") + offset,
            "length": F.least(F.col("length") - offset, F.lit(longest)),
            "ids": F.substring(
                "ids", offset * bytes_per_id + 1, longest * bytes_per_id
            ),
        }
    )


def _round_up_length(length: int, capacity: int) -> int:
    step = 1 << max(0, length.bit_length() - SIZE_DIGITS)
    return min(capacity, -(-length // step) * step)


def _allocate_slots(sizes: np.ndarray, plan: Plan) -> list[tuple]:
    """Allocate a range of chunk ranks to each size in each pattern. Returns at most a few rows per pair of sizes."""
    slots = []
    next_rank = [0] * len(sizes)
    next_sequence = 0
    for pattern, count in plan:
        for size_idx in np.flatnonzero(pattern):
            first_rank = next_rank[size_idx]
            per_sequence = int(pattern[size_idx])
            next_rank[size_idx] += per_sequence * count
            slots.append(
                (
                    int(sizes[size_idx]),
                    first_rank,
                    next_rank[size_idx],
                    per_sequence,
                    next_sequence,
                )
            )
        next_sequence += count
    return slots


def _place(chunks: DataFrame, slots: list[tuple]) -> DataFrame:
    ranked = number_rows(
        chunks,
        ["doc_id", "start", "stored_id"],
        "rank",
        within="size",
        data_type="bigint",
    )
    assignments = (
        ranked.join(
            F.broadcast(create_local_df(chunks.sparkSession, slots, SLOTS)), "size"
        )
        .filter(F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1))
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    )
    return assignments.select(
        *PIECE_KEY, "sequence_id", (cumulative_length - F.col("length")).alias("offset")
    )
