"""Test the prefix encoder against the tokenizers library and a naive BPE reference implementation."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snagmine.llm import bpe
from snagmine.llm.bpe_prefixes import PrefixEncoder
from snagmine.scratch import create_local_df
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import assert_rows, rows

EDGE_CASE_FRAGMENTS = [
    *"ab1 '\n\t!é中😀\xa0\x1c\x85 \0",
    "  ",
    *"'s 'll 'RE the ==== <|endoftext|> <|".split(),
]


def reference_bpe_merge(word: bytes, merges: list[tuple[int, int]]) -> list[int]:
    tokens = list(word)
    for token, pair in enumerate(merges, 256):
        index = 0
        while index < len(tokens):
            if tuple(tokens[index : index + 2]) == pair:
                tokens[index : index + 2] = [token]
            index += 1
    return tokens


def encode_with_library(
    library_tokenizer: Tokenizer, texts: list[str]
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library_tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("seed", range(5))
def test_bulk_and_per_word_encoding_match_reference_for_random_merges(seed):
    rng = random.Random(seed)
    token_bytes = {byte: bytes([byte]) for byte in b"abc"}
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(
            list(token_bytes),
            [1 / len(text) ** 2 for text in token_bytes.values()],
            k=2,
        )
        if token_bytes[left] + token_bytes[right] not in token_bytes.values():
            token_bytes[256 + len(merges)] = token_bytes[left] + token_bytes[right]
            merges.append((left, right))
    words = [bytes(rng.choices(b"aabc", k=rng.randrange(1, 30))) for _ in range(600)]
    encoder = PrefixEncoder(merges)
    expected = [reference_bpe_merge(word, merges) for word in words]
    assert encoder.encode(pa.array(words)).to_pylist() == expected
    assert encoder.encode(pa.array(words[:100])).to_pylist() == expected[:100]


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_edge_case_texts_match_library_ids_and_round_trip(
    tokenizer, library_tokenizer, texts
):
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == encode_with_library(library_tokenizer, texts)
    assert tokenizer.decode(encoded) == texts


def test_unicode_character_classes_match_library(tokenizer, library_tokenizer):
    code_points = [
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{chr(code_point)}'s  " for code_point in code_points[start::200])
        for start in range(200)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library_tokenizer, texts
    )


def test_dataframe_with_edge_case_rows_round_trips(spark, tokenizer, library_tokenizer):
    long_texts = [
        prose(random.Random(2), 100_000),
        "a" * 50_001,
        " " * 9_999 + "x",
        "字" * 5_000,
    ]
    input_rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        *enumerate(long_texts, 4),
    ]
    encoded = bpe.encode_documents(
        with_conflicting_columns(documents(spark, input_rows)), tokenizer
    )
    texts = [text or "" for _, text in input_rows]
    expected = zip(
        (doc_id for doc_id, _ in input_rows),
        encode_with_library(library_tokenizer, texts),
        texts,
    )
    assert_rows(
        bpe.decode_documents(with_conflicting_columns(encoded), tokenizer), expected
    )


def test_decoding_malformed_id_lists_matches_library(
    spark, tokenizer, library_tokenizer
):
    id_lists = [None, [], [50256, 127, 64], [64, None, 99_999, -1, 65], [172, 253]]
    encoded = create_local_df(
        spark, enumerate(id_lists), "doc_id bigint, ids array<int>"
    )
    sanitized_id_lists = (
        [i for i in ids or [] if i is not None and i >= 0] for ids in id_lists
    )
    expected = enumerate(
        library_tokenizer.decode(ids, skip_special_tokens=False)
        for ids in sanitized_id_lists
    )
    assert_rows(bpe.decode_documents(encoded, tokenizer).drop("ids"), expected)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        rows(
            bpe.decode_documents(
                bpe.encode_documents(documents(spark, []), tokenizer), tokenizer
            )
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(
            json.loads(
                Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
            )
        )
