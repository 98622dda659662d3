"""Encode and decode a corpus with a byte-level BPE tokenizer."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snagmine.llm.bpe_prefixes import N_BYTES, PrefixEncoder
from snagmine.llm.bpe_words import word_start_mask
from snagmine.llm.frames import repartition_if_small, clean_text
from snagmine.llm.tasks import (
    binary_array,
    map_column_batches,
    binary_array_to_numpy,
    share,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes that map to their own code point in a tokenizer file. The rest map to code points from U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class ByteBpe:
    """A tokenizer for Arrow arrays that reads the ``tokenizers`` library's JSON format and produces the same ids."""

    def __init__(self, config: dict):
        _require_plain_byte_level(config)
        unprintable = [byte for byte in range(N_BYTES) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {
            chr(code_point): byte
            for code_point, byte in enumerate(unprintable, N_BYTES)
        }

        ranks, merges = dict(char_to_byte), []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"The merge {merge!r} does not make a new token of two earlier ones"
                )
            merges.append((ranks[left], ranks[right]))
            ranks[left + right] = len(ranks)
        self._encoder = PrefixEncoder(merges)

        vocabulary = config["model"]["vocab"]
        self._ids = np.array(
            [vocabulary[token] for token in sorted(ranks, key=ranks.get)], np.int32
        )
        self._added = {
            token["content"].encode(): token["id"]
            for token in config.get("added_tokens", [])
        }
        id_to_bytes = dict(zip(self._ids.tolist(), self._encoder.texts)) | {
            i: text for text, i in self._added.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], pa.binary()
        )

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Load a tokenizer file on the driver. Defaults to the 50,000-token tokenizer in ``$TOKENIZER_DIR``."""
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(json.loads(tokenizer_path.read_bytes()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Each distinct word is encoded only once."""
        data, offsets = binary_array_to_numpy(texts)
        added_spans = self._added_spans(texts, data, offsets)
        start_mask = word_start_mask(data, np.append(offsets, added_spans))
        for start, end in added_spans:
            start_mask[start + 1 : end] = False
        word_offsets = np.flatnonzero(start_mask)
        words = binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(word_offsets, offsets)), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unk_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        data, offsets = binary_array_to_numpy(
            self._spellings.take(
                np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
            )
        )
        text_offsets = offsets[
            np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        ]
        return [
            text.decode(errors="replace")
            for text in binary_array(data, text_offsets).to_pylist()
        ]

    def _added_spans(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the ``(start, end)`` byte spans of added tokens, such as the end-of-text token."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        )
        matched_rows = {
            row
            for token in self._added
            for row in np.flatnonzero(pc.match_substring(texts, token))
        }
        spans = [
            match.span()
            for row in matched_rows
            for match in pattern.finditer(data, offsets[row], offsets[row + 1])
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        tokens = self._encoder.encode(words)
        bpe_ids = pa.ListArray.from_arrays(
            tokens.offsets, self._ids[tokens.values.to_numpy()]
        )
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], bpe_ids.type
        )
        return pc.coalesce(
            added_ids.take(
                pc.index_in(words, pa.array(list(self._added), pa.binary()))
            ),
            bpe_ids,
        )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[flag]
            for token in config.get("added_tokens", [])
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode each ``(doc_id, text)`` row as ``(doc_id, ids)``. Large inputs are not shuffled.

    Texts are not truncated or wrapped in special tokens. Null and empty texts yield an empty array. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input produces empty output.
    """
    shared_tokenizer = share(docs.sparkSession, tokenizer)
    texts_df = repartition_if_small(docs.select("doc_id", clean_text()))
    return map_column_batches(
        texts_df,
        "text",
        lambda batch: [shared_tokenizer.value.encode(batch)],
        "ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, ids, text)``, keeping special tokens in the text.

    A null or empty array yields an empty string, and null or unknown token ids are skipped. Null document ids and
    duplicate rows pass through, other columns are ignored, and empty input produces empty output.
    """
    shared_tokenizer = share(encoded_df.sparkSession, tokenizer)
    ids_df = encoded_df.select("doc_id", "ids")
    return map_column_batches(
        ids_df,
        "ids",
        lambda ids: [ids, shared_tokenizer.value.decode(ids)],
        "ids array<int>, text string",
    )
