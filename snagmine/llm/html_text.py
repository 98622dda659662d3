"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

A block's words score positively, and its enclosing and preceding tags negatively, according to their feature weights
(see `html_features`). A single pass finds the contiguous region with the highest total. Blocks in that region can be
skipped for a penalty, so an ad between two paragraphs is dropped without truncating the article.

All weights, including the skip penalty, are learned from labelled pages. The model is log-linear: a region's
probability is proportional to the exponential of its score, and training maximizes the likelihood of labelled regions.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmine.llm.frames import (
    bounded_sample,
    lottery,
    repartition_if_small,
    clean_text,
)
from snagmine.llm.html_features import (
    LENGTH_BINS,
    TAG,
    WORD,
    Features,
    PageFeatureExtractor,
    hash_feature,
)
from snagmine.llm.html_labels import (
    BLOCK_SEPARATOR,
    label_by_markup,
    generate_synthetic_pages,
)
from snagmine.llm.html_tokens import Page
from snagmine.llm.tasks import map_column_batches, share
from snagmine.scratch import materialize

SKIP_FEATURE = hash_feature(TAG, "skip")
# Initial weights: before training, all words are weighted equally, as are all tags.
UNIFORM_WEIGHTS = {
    **{
        hash_feature(WORD, "length", bin_index): 0.5
        for bin_index in range(len(LENGTH_BINS))
    },
    hash_feature(TAG, "tag"): -0.4,
    hash_feature(TAG, "crossed"): -0.4,
    SKIP_FEATURE: -0.4,
}
EPOCHS = 6
# Rates for (words, tags). A single tag or class name may have to outweigh all the word features of a long paragraph.
LEARNING_RATES = (0.5, 1.0)
# Features seen on fewer pages, such as generated class names, would only overfit to individual pages.
MIN_PAGES = 4
EXAMPLE_SCHEMA = (
    "keys array<int>, first array<int>, end array<int>, is_main array<boolean>"
)


class TrainingExample(NamedTuple):
    """A page's features and a boolean mask of its main-text blocks."""

    features: Features
    is_main: np.ndarray


class TokenWeights:
    """Lookup table of feature weights. Unknown features have zero weight."""

    def __init__(self, weights: Mapping[int, float] = UNIFORM_WEIGHTS):
        self._keys, self._values = map(np.array, zip(*sorted(weights.items())))
        self.skip = weights.get(SKIP_FEATURE, 0.0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys) % len(self._keys)
        return np.where(self._keys[indices] == keys, self._values[indices], 0)


def best_region(scores: Iterable[tuple[float, float]]) -> slice:
    """Return the highest-scoring slice of blocks, given ``(gap score, block score)`` pairs. Ties go to the first."""
    best_score = 0.0
    region = slice(0)
    total = 0.0
    start = 0
    for i, (gap_score, block_score) in enumerate(scores):
        total += gap_score
        if total <= 0:
            total, start = 0.0, i
        total += block_score
        if total > best_score:
            best_score, region = total, slice(start, i + 1)
    return region


def extract_page_text(
    source: str, weights: TokenWeights, extractor: PageFeatureExtractor | None = None
) -> str:
    """Return the text of a page's highest-scoring region, excluding skipped blocks."""
    page = Page(source)
    if not page.blocks:
        return ""
    features = (extractor or PageFeatureExtractor()).describe(page)
    is_selected = _choose(
        *_scores(features, weights.of(features.keys), len(page.blocks)), weights.skip
    )
    return BLOCK_SEPARATOR.join(
        page.blocks[index].text for index in np.flatnonzero(is_selected)
    )


def extract_main_text(pages_df: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row. Other columns are ignored.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    Null pages and pages without main text yield an empty string, and long pages are not truncated. Null ids and
    duplicate rows are preserved, and empty input produces empty output.
    """
    shared_weights = share(pages_df.sparkSession, weights)

    def extract_batch(sources: pa.Array) -> list:
        extractor = PageFeatureExtractor()
        return [
            [
                extract_page_text(source, shared_weights.value, extractor)
                for source in sources.to_pylist()
            ]
        ]

    return map_column_batches(
        repartition_if_small(pages_df.select("page_id", "url", clean_text("html"))),
        "html",
        extract_batch,
        "text string",
    )


def fit_token_weights(
    labelled_df: DataFrame, *, max_pages: int = 2500, max_chars: int = 300_000
) -> TokenWeights:
    """Fit weights on ``(html, text)`` rows, where ``text`` is the expected output.

    Samples up to `max_pages` pages of at most `max_chars` characters each. Empty input returns the initial weights.
    """

    def featurize_batch(pairs: pa.Array) -> list:
        extractor = PageFeatureExtractor()
        examples = (
            build_training_example(source, text, extractor)
            for source, text in pairs.to_pylist()
        )
        return list(
            zip(
                *(
                    (*example.features, example.is_main) if example else (None,) * 4
                    for example in examples
                )
            )
        )

    eligible_df = labelled_df.select(clean_text("html"), clean_text()).filter(
        F.length("html") <= max_chars
    )
    sampled_df = bounded_sample(
        eligible_df.withColumn("ticket", lottery("html", "text")), "ticket", max_pages
    )
    repartitioned_df = sampled_df.repartition(
        labelled_df.sparkSession.sparkContext.defaultParallelism
    )
    examples_df = map_column_batches(
        repartitioned_df.select("ticket", F.array("html", "text").alias("pair")),
        "pair",
        featurize_batch,
        EXAMPLE_SCHEMA,
    ).dropna()
    columns = examples_df.toArrow().sort_by("ticket").drop_columns("ticket").columns
    arrays = (
        [cell.values.to_numpy(zero_copy_only=False) for cell in row]
        for row in zip(*columns)
    )
    return train_weights(
        [TrainingExample(Features(*features), is_main) for *features, is_main in arrays]
    )


def fit_crawl_weights(pages_df: DataFrame) -> TokenWeights:
    """Fit weights for an unlabelled crawl, using a sample weakly labelled from its markup plus synthetic pages."""
    return fit_token_weights(
        materialize(
            label_by_markup(pages_df).union(
                generate_synthetic_pages(pages_df.sparkSession)
            )
        )
    )


def build_training_example(
    source: str, text: str, extractor: PageFeatureExtractor
) -> TrainingExample | None:
    """Build a training example from a labelled page, or return None if the page has no visible text."""
    page = Page(source)
    main_texts = set(text.split(BLOCK_SEPARATOR))
    is_main = np.array([block.text in main_texts for block in page.blocks])
    return TrainingExample(extractor.describe(page), is_main) if page.blocks else None


def train_weights(examples: Sequence[TrainingExample]) -> TokenWeights:
    """Train by per-page gradient ascent with AdaGrad, keeping word weights non-negative and tag weights non-positive."""
    unique_keys_by_page = [
        np.unique(np.append(features.keys, SKIP_FEATURE), return_inverse=True)
        for features, _ in examples
    ]
    all_keys = np.concatenate(
        [list(UNIFORM_WEIGHTS), *(keys for keys, _ in unique_keys_by_page)]
    )
    vocabulary, n_pages = np.unique(all_keys, return_counts=True)
    indices_by_page = [
        (np.searchsorted(vocabulary, keys), inverse)
        for keys, inverse in unique_keys_by_page
    ]
    signs = np.where(vocabulary & 1 == WORD, 1, -1)
    rates = np.take(LEARNING_RATES, vocabulary & 1) * (n_pages >= MIN_PAGES)
    weights = TokenWeights().of(vocabulary)
    grad_sq_sums = np.ones(len(vocabulary))
    rng = np.random.default_rng(0)
    for epoch in range(EPOCHS):
        for page_index in rng.permutation(len(examples)):
            (features, is_main), (indices, inverse) = (
                examples[page_index],
                indices_by_page[page_index],
            )
            page_weights = weights[indices][inverse]
            expected_counts = _expected_usage_counts(
                *_scores(features, page_weights[:-1], len(is_main)), page_weights[-1]
            )
            cum_residuals = np.append(
                0, np.cumsum(_usage_counts(is_main) - expected_counts)
            )
            entry_gradients = np.append(
                cum_residuals[features.end] - cum_residuals[features.first],
                cum_residuals[-1] - cum_residuals[-2],
            )
            gradient = np.bincount(inverse, entry_gradients)
            grad_sq_sums[indices] += gradient**2
            updated_weights = weights[indices] + rates[indices] * (
                1 - epoch / EPOCHS
            ) * gradient / np.sqrt(grad_sq_sums[indices])
            weights[indices] = np.where(
                updated_weights * signs[indices] > 0, updated_weights, 0
            )
    return TokenWeights(dict(zip(vocabulary.tolist(), weights.tolist())))


def _scores(
    features: Features, weights: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score of the gap before each block and the score of each block."""
    start_weights, end_weights = (
        np.bincount(positions, weights, 2 * n_blocks + 1)
        for positions in (features.first, features.end)
    )
    totals = np.cumsum(start_weights - end_weights)
    return totals[:n_blocks], totals[n_blocks:-1]


def _choose(
    gap_scores: np.ndarray, block_scores: np.ndarray, skip_penalty: float
) -> np.ndarray:
    is_selected = np.zeros(len(block_scores), bool)
    region = best_region(
        zip(gap_scores.tolist(), np.maximum(block_scores, skip_penalty).tolist())
    )
    is_selected[region] = block_scores[region] > skip_penalty
    return is_selected


def _usage_counts(is_selected: np.ndarray) -> np.ndarray:
    """Count how often each gap, each block and the skip penalty, in that order, contribute to the selection's score."""
    in_region = (
        np.maximum.accumulate(is_selected)
        & np.maximum.accumulate(is_selected[::-1])[::-1]
    )
    return np.concatenate(
        [
            [0],
            in_region[1:] & in_region[:-1],
            is_selected,
            [(in_region & ~is_selected).sum()],
        ]
    )


def _expected_usage_counts(
    gap_scores: np.ndarray, block_scores: np.ndarray, skip_penalty: float
) -> np.ndarray:
    """Compute the expectation of `_usage_counts` over all selections, using forward-backward in log space."""
    keep_or_skip = np.logaddexp(block_scores, skip_penalty)
    totals = np.cumsum(gap_scores + keep_or_skip)
    forward = (
        np.append(-np.inf, np.logaddexp.accumulate(block_scores - totals)[:-1])
        + totals
        - keep_or_skip
    )
    backward = (
        np.append(
            np.logaddexp.accumulate((totals - keep_or_skip + block_scores)[::-1])[
                -2::-1
            ],
            -np.inf,
        )
        - totals
    )
    end_scores = np.logaddexp(0, forward) + block_scores
    log_normalizer = np.logaddexp.reduce(end_scores, initial=0)
    gap_probs = np.exp(
        forward + np.logaddexp(block_scores, keep_or_skip + backward) - log_normalizer
    )
    block_probs = np.exp(end_scores + np.logaddexp(0, backward) - log_normalizer)
    return np.concatenate(
        [
            gap_probs,
            block_probs,
            [np.exp(forward + skip_penalty + backward - log_normalizer).sum()],
        ]
    )
