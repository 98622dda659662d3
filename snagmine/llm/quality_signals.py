"""Language-independent text quality signals and a classifier trained on them."""

from dataclasses import dataclass
from zlib import crc32

import numpy as np

# Byte classes. The fraction of a text's bytes in each class is a signal.
BYTE_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "brackets_and_quotes": b"()[]{}<>\"'`",
    "separators": b"|/\\_-=~",
    "symbols": b"#$%&*+@^",
}
WORD_SIGNALS = (
    "log_words",
    "log_word_length",
    "short_words",
    "commonest_word",
    "stutters",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_word_triples",
    "repeated_lines",
    "log_words_per_line",
)
N_SIGNALS = len(BYTE_KINDS) + len(WORD_SIGNALS)
SHORT_WORD_BYTES = 3
# Duplicates are counted per window of this many words, since any long text naturally repeats words.
WINDOW_WORDS = 256
# Quantiles used as the knots of each signal's piecewise-linear function.
KNOT_QUANTILES = (0, 0.03, 0.1, 0.5, 0.9, 0.97, 1)
RIDGE, NEWTON_STEPS = 1.0, 30

_KIND_OF_BYTE = np.array(
    [[byte in kind for byte in range(256)] for kind in BYTE_KINDS.values()], float
)


def text_signals(text: bytes) -> list[float] | None:
    """Return the `BYTE_KINDS` fractions, then the `WORD_SIGNALS`, for a full text, or None if it has no words."""
    words = text.split()
    if not words:
        return None
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    bigrams = hashes[:-1] << 32 | hashes[1:]
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        *(
            _KIND_OF_BYTE
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text)
        ),
        np.log(len(words)),
        np.log(lengths.sum() / len(words)),
        np.count_nonzero(lengths <= SHORT_WORD_BYTES) / len(words),
        (np.unique(hashes, return_counts=True)[1].max() - 1) / len(words),
        np.count_nonzero(hashes[1:] == hashes[:-1]) / len(words),
        _count_duplicates(hashes) / len(words),
        _count_duplicates(bigrams) / len(words),
        _count_duplicates(bigrams[:-1] * 31 + bigrams[1:]) / len(words),
        1 - len(set(lines)) / len(lines),
        np.log(len(words) / len(lines)),
    ]


def _count_duplicates(values: np.ndarray) -> int:
    sorted_keys = np.sort(
        values + np.arange(len(values), dtype=np.uint64) // WINDOW_WORDS
    )
    return np.count_nonzero(sorted_keys[1:] == sorted_keys[:-1])


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on a piecewise-linear function of each signal, with the prior log-odds subtracted.

    The first and last `knots` bound the training range. Signals are clipped to it to avoid extrapolation.
    """

    knots: np.ndarray
    weights: np.ndarray
    intercept: float
    base_rate: float

    def evidence(self, signals: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of good versus bad text for each row of signals."""
        return (
            _piecewise_linear_basis(signals, self.knots) @ self.weights + self.intercept
        )


def fit_text_classifier(signals: np.ndarray, labels: np.ndarray) -> TextClassifier:
    """Fit to labels from 0 (bad) to 1 (good) with Newton's method. Evidence is zero unless both classes occur."""
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    if len(np.unique(labels)) < 2:
        return TextClassifier(
            np.zeros((2, N_SIGNALS)), np.zeros(N_SIGNALS), 0.0, base_rate
        )
    knots = np.quantile(signals, KNOT_QUANTILES, axis=0)
    basis = _piecewise_linear_basis(signals, knots)
    mean = basis.mean(axis=0)
    scale = np.maximum(basis.std(axis=0), 0.02)
    design = np.column_stack([(basis - mean) / scale, np.ones(len(basis))])
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - RIDGE * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    slopes = weights[:-1] / scale
    return TextClassifier(
        knots,
        slopes,
        weights[-1] - mean @ slopes - np.log(base_rate / (1 - base_rate)),
        base_rate,
    )


def _piecewise_linear_basis(signals: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.hstack([np.clip(signals, knot, knots[-1]) for knot in knots[:-1]])
