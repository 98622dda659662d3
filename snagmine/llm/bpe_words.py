"""Vectorized pre-tokenization: find the word boundaries that byte-level BPE merges cannot cross.

A word is an English contraction suffix, a run of letters, numbers or other symbols with one optional leading space,
or a run of whitespace. When text follows a whitespace run, the run's last character is split off: a space is attached
to the next word, and any other whitespace character becomes a word of its own.
"""

import numpy as np
from tokenizers import Regex, pre_tokenizers

OTHER, LETTER, NUMBER, SPACE = range(4)
# The character classes and contractions of the byte-level split pattern.
CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def word_start_mask(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of word starts for each byte of UTF-8 `data` and its end. Words never cross `text_offsets`."""
    classes = _byte_classes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    starts = is_boundary.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]

    is_whitespace_end = (classes == SPACE) & starts[1:] & ~is_boundary[1:]
    is_leading_space = is_whitespace_end & (data == ord(" "))
    starts[1:] &= ~is_leading_space
    starts[:-1] |= is_leading_space
    standalone_offsets = np.flatnonzero(is_whitespace_end & ~is_leading_space)
    while (is_continuation := data[standalone_offsets] & 0xC0 == 0x80).any():
        standalone_offsets -= is_continuation
    starts[standalone_offsets] = True

    apostrophes = np.flatnonzero(starts[:-1] & (data == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    class_table = _classify_code_points(np.arange(256)).tobytes()
    classes = np.frombuffer(bytearray(data.data).translate(class_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct = np.unique(code_points)
    n_bytes = 2 + (code_points >= 0x800).astype(np.int8) + (code_points >= 0x10000)
    classes[non_ascii] = np.repeat(
        _classify_code_points(distinct)[np.searchsorted(distinct, code_points)], n_bytes
    )
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the tokenizer's regex engine, since Python's uses a different Unicode version."""
    characters = code_points.astype("<u4").tobytes().decode("utf-32-le")
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in matcher.pre_tokenize_str(characters):
            classes[start:end] = char_class
    return classes
