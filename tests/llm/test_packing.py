"""Tests that sequence packing preserves every token and keeps padding low."""

import random
from collections import defaultdict
from functools import cache
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from snagmine.llm import cutting_stock, packing
from snagmine.scratch import materialize
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import rows

SEPARATOR_ID = 1


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_knapsack_finds_highest_value_pattern_containing_each_size():
    rng = np.random.default_rng(3)
    sizes, capacity = np.array([3, 4, 7, 9, 13]), 29
    feasible = np.array(
        [
            counts
            for counts in product(range(10), repeat=5)
            if sizes @ counts <= capacity
        ]
    )
    for prices in rng.normal(sizes, 4, (20, 5)):
        for item, pattern in enumerate(
            cutting_stock.best_patterns(sizes, prices, capacity)
        ):
            assert pattern[item] and sizes @ pattern <= capacity
            assert prices @ pattern == pytest.approx(
                (feasible[feasible[:, item] > 0] @ prices).max()
            )


@pytest.mark.parametrize("scale", [1, 10**10])
def test_column_generation_is_optimal_on_first_fit_decreasing_worst_case(scale):
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * scale
    plan = cutting_stock.plan_sequences(sizes, demand, 100)
    assert sum(count for _, count in plan) == 9 * scale
    assert (sum(pattern * count for pattern, count in plan) == demand).all()


@pytest.mark.parametrize("seed", range(10))
def test_plan_meets_demand_exactly_within_capacity(seed):
    rng = np.random.default_rng(seed)
    sizes = np.unique(rng.integers(1, 257, 60))
    demand = rng.integers(1, 2 + 10 ** (seed % 7), len(sizes))
    plan = cutting_stock.plan_sequences(sizes, demand, 256)
    assert all(0 < sizes @ pattern <= 256 and count > 0 for pattern, count in plan)
    assert (sum(pattern * count for pattern, count in plan) == demand).all()


def test_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    def compute_optimality_gap(seed: int) -> int:
        rng = np.random.default_rng(seed)
        sizes = np.unique(rng.integers(3, 24, 4))
        demand = rng.integers(1, 6, len(sizes))
        patterns = np.array(
            [
                counts
                for counts in product(*map(range, demand + 1))
                if 0 < sizes @ counts <= 32
            ]
        )

        @cache
        def min_sequences(remaining: tuple) -> int:
            return (
                1
                + min(
                    min_sequences(tuple(residual))
                    for residual in remaining - patterns
                    if residual.min() >= 0
                )
                if any(remaining)
                else 0
            )

        return sum(
            count for _, count in cutting_stock.plan_sequences(sizes, demand, 32)
        ) - min_sequences(tuple(demand))

    gaps = [*map(compute_optimality_gap, range(60))]
    assert set(gaps) <= {0, 1} and sum(gaps) <= 3


def test_packs_every_token_exactly_once(spark, tokenizer, library_tokenizer):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " a" * 255,
        " a" * 256,
        prose(rng, 20_000),
        *(prose(rng, rng.randrange(90)) for _ in range(400)),
    ]
    input_df = with_conflicting_columns(documents(spark, texts))
    chunks_df = materialize(
        packing.pack_documents(
            input_df, tokenizer, separator_id=SEPARATOR_ID, capacity=256
        )
    )
    sequences = rows(packing.assemble_sequences(chunks_df, pad_id=70_000, capacity=256))

    tokens_by_doc = defaultdict(list)
    positions_by_sequence = defaultdict(list)
    for doc_id, start, length, doc_tokens, ids, sequence_id, offset in rows(chunks_df):
        assert start == len(tokens_by_doc[doc_id]) and start + length <= doc_tokens
        assert unpack_token_ids(sequences[sequence_id][3])[
            offset : offset + length
        ] == unpack_token_ids(ids)
        tokens_by_doc[doc_id] += unpack_token_ids(ids)
        positions_by_sequence[sequence_id] += range(offset, offset + length)
    encodings = library_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, SEPARATOR_ID]
        for doc_id, encoding in enumerate(encodings)
    }
    for sequence_id, n_tokens, _, ids in sequences:
        assert sorted(positions_by_sequence[sequence_id]) == list(range(n_tokens))
        assert unpack_token_ids(ids)[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [70_000] * (256 - n_tokens)
        )
    assert sum(map(len, tokens_by_doc.values())) > 0.99 * 256 * len(sequences)


def test_splits_documents_that_pack_poorly(spark, tokenizer):
    chunks_df = packing.pack_documents(
        documents(spark, [" a" * 32] * 64),
        tokenizer,
        separator_id=SEPARATOR_ID,
        capacity=64,
    )
    assert rows(chunks_df.groupBy("sequence_id").sum("length")) == [
        (sequence_id, 64) for sequence_id in range(33)
    ]


def test_splits_equal_length_documents_without_retokenizing(
    spark, tokenizer, library_tokenizer
):
    rng = random.Random(28)
    texts = ["".join(rng.choices([" a", " the", " of"], k=229)) for _ in range(300)]
    with patch.object(
        packing, "cut_documents", wraps=packing.cut_documents
    ) as tokenize_spy:
        chunks_df = materialize(
            packing.pack_documents(
                documents(spark, texts), tokenizer, separator_id=SEPARATOR_ID
            )
        )
    assert tokenize_spy.call_count == 1

    tokens_by_doc = defaultdict(list)
    for doc_id, start, length, _, ids, *_ in rows(chunks_df):
        assert (start, length) == (
            len(tokens_by_doc[doc_id]),
            len(unpack_token_ids(ids)),
        )
        tokens_by_doc[doc_id] += unpack_token_ids(ids)
    encodings = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, SEPARATOR_ID]
        for doc_id, encoding in enumerate(encodings)
    }
    assert 300 * 230 >= 0.98 * 2048 * (
        chunks_df.select("sequence_id").distinct().count() - 1
    )


def test_packs_duplicate_rows_and_null_ids(spark, tokenizer):
    input_df = documents(spark, [(1, " a b"), (1, " a b"), (None, " a b")])
    chunks_df = packing.pack_documents(input_df, tokenizer, separator_id=SEPARATOR_ID)
    assert rows(chunks_df.select("doc_id", "sequence_id", "offset")) == [
        (None, 0, 0),
        (1, 0, 3),
        (1, 0, 6),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    chunks_df = packing.pack_documents(
        documents(spark, []), tokenizer, separator_id=SEPARATOR_ID
    )
    assert (
        rows(chunks_df) == rows(packing.assemble_sequences(chunks_df, pad_id=0)) == []
    )
