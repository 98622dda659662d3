"""Group near-duplicate documents by SimHash, using deletion-variant signatures to find candidate pairs.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some segment differs by at
most one bit. Each segment is indexed both unchanged and with each bit as a wildcard, so an equi-join finds every such
pair. The segments are twice as long as exact matching would allow, which keeps false-positive candidates rare.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmine.functions.arrays import nested_literal
from snagmine.llm.components import connected_components, local_connected_components
from snagmine.llm.frames import (
    document_key,
    run_phase,
    repartition_if_small,
    nest_input_columns,
    restore_input_columns,
    clean_text,
)
from snagmine.llm.tasks import map_column_batches, local_indices, batch_slices
from snagmine.operators.lookup import lookup_join
from snagmine.scratch import materialize

BITS = 64
HASH_SEED = 42
# Fingerprints that share a segment are verified in blocks of about this size, regardless of skew.
BLOCK_SIZE = 1024
HASHES_AT_ONCE = 1 << 16
COMPARISONS_AT_ONCE = 1 << 20


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, setting each bit that is set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle forms a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        return [[_fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    texts = repartition_if_small(
        documents.select("doc_id", clean_text().cast("binary").alias("text"))
    )
    return map_column_batches(texts, "text", fingerprint_batch, "fingerprint bigint")


def near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row, ignoring other columns.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have fingerprint 0 and are matched normally.
    Duplicate rows are preserved. Rows with a null id are matched too, but never supply the component id, which is null
    if the group has only such rows. Long texts are not truncated, and empty input produces empty output.
    """
    fingerprinted = materialize(fingerprints(documents, shingle_words))

    def assign_component_ids() -> DataFrame:
        agg_exprs = F.min("doc_id").alias("first_id"), (F.count("*") > 1).alias(
            "is_shared"
        )
        unique_fingerprints = materialize(
            fingerprinted.groupBy("fingerprint").agg(*agg_exprs)
        )
        components = connected_components(
            materialize(spanning_links(unique_fingerprints, max_distance))
        )
        # Singletons use their own id as the component id. Excluding them keeps the corpus out of both broadcasts.
        members = materialize(
            unique_fingerprints.join(
                components.toDF("fingerprint", "component"), "fingerprint", "left"
            )
            .filter(F.col("is_shared") | F.col("component").isNotNull())
            .select(
                "fingerprint",
                "first_id",
                F.coalesce("component", "fingerprint").alias("component"),
            )
        )
        component_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        return lookup_join(members, component_ids, "component").select(
            "fingerprint", "component_id"
        )

    labelled = lookup_join(
        fingerprinted,
        run_phase(documents.sparkSession, assign_component_ids),
        "fingerprint",
        "left",
    )
    return labelled.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each `near_duplicate_groups` group.

    Exactly one row per group is kept, even if ids are null or duplicated. Null ids sort last. Ties are broken by the
    smaller text hash, then by the remaining columns compared as a string. Empty input produces empty output.
    """
    key = F.struct(F.isnull("doc_id").alias("lacks_id"), document_key()).alias("key")
    keyed = documents.select(key.alias("doc_id"), "text")
    groups = near_duplicate_groups(
        keyed, shingle_words=shingle_words, max_distance=max_distance
    )
    canonical_keys = (
        groups.filter(F.col("doc_id") == F.col("component_id"))
        .select(F.col("doc_id").alias("key"))
        .distinct()
    )
    # Partial aggregation collapses duplicate rows before the shuffle, which the aggregation and the join share.
    first_row = F.min_by("row", F.col("row").dropFields("text").cast("string")).alias(
        "row"
    )
    return restore_input_columns(
        nest_input_columns(documents, key)
        .groupBy("key")
        .agg(first_row)
        .join(canonical_keys, "key", "left_semi"),
        {},
    )


def spanning_links(
    unique_fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``fingerprint`` edges ``(a, b)`` with the same connected components as all pairs within `max_distance`.

    Each task reduces its verified pairs to a spanning forest, so large clusters never emit every pair.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    bit_masks = np.int64(1) << np.arange(BITS)
    segments = [
        bits.tolist() for bits in np.array_split(bit_masks, max_distance // 2 + 1)
    ]
    blocks = materialize(
        _build_candidate_blocks(
            unique_fingerprints, [sum(bits) for bits in segments], block_size
        )
    )

    # Wildcard 0 means an exact match. Any other joins a segment with that bit unset to the one with it set.
    wildcards = nested_literal(
        [[0, *bits] for bits in segments], "array<array<bigint>>"
    )
    variants = blocks.withColumn("wildcard", F.explode(wildcards[F.col("segment")]))
    masked_bit = F.col("bits").bitwiseAND(F.col("wildcard"))

    def build_join_side(name: str, df: DataFrame) -> DataFrame:
        signature = [
            "segment",
            "wildcard",
            F.col("bits").bitwiseXOR(masked_bit).alias("rest"),
        ]
        return df.select(
            *signature,
            F.col("block").alias(f"{name}_block"),
            F.col("members").alias(name),
        )

    left = build_join_side("a", variants.filter(masked_bit == 0))
    right = build_join_side("b", variants.filter(masked_bit == F.col("wildcard")))
    has_new_pairs = F.expr(
        "wildcard <> 0 OR a_block < b_block OR a_block = b_block AND size(a) > 1"
    )
    # Force a sort-merge join: Spark estimates size from the materialized blocks and would broadcast one side,
    # even though each block explodes to one row per wildcard.
    candidates = left.join(right.hint("merge"), ["segment", "wildcard", "rest"]).filter(
        has_new_pairs
    )
    repartitioned = candidates.repartition(
        "segment", "wildcard", "rest", "a_block", "b_block"
    ).select("a", "b")
    return repartitioned.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "a bigint, b bigint",
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(
            hashes[start : start + HASHES_AT_ONCE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _build_candidate_blocks(
    unique_fingerprints: DataFrame, masks: list[int], block_size: int
) -> DataFrame:
    """Group fingerprints by ``(segment, bits)``, salting skewed keys to bound the size of each list."""
    key_cols = ["segment", "bits"]
    segment_bits = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint")) for mask in masks)
    )
    segments = unique_fingerprints.select(
        "fingerprint", F.posexplode(segment_bits).alias(*key_cols)
    )
    block_counts = segments.groupBy(*key_cols).agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    skewed_keys = materialize(block_counts.filter(F.col("n_blocks") > 1))
    block = F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_blocks", F.lit(1))).alias(
        "block"
    )
    return (
        lookup_join(segments, skewed_keys, key_cols, "left")
        .groupBy(*key_cols, block)
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _verify_candidate_pairs(
    meetings: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in meetings:
        a_sizes, b_sizes = (
            batch[side].value_lengths().to_numpy().astype(np.int64) for side in "ab"
        )
        for rows in batch_slices(a_sizes * b_sizes, COMPARISONS_AT_ONCE):
            n_a, n_b = a_sizes[rows], b_sizes[rows]
            n_pairs = np.repeat(n_b, n_a)
            b_offsets = np.repeat(np.cumsum(n_b) - n_b, n_a)
            a = np.repeat(batch["a"][rows].flatten().to_numpy(), n_pairs)
            b = (
                batch["b"][rows]
                .flatten()
                .to_numpy()[np.repeat(b_offsets, n_pairs) + local_indices(n_pairs)]
            )
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            nodes, roots = local_connected_components(a[is_match], b[is_match])
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )
