"""Language identification with a nearest-centroid classifier over TF-IDF character n-grams.

Each language has several centroids, fitted with spherical k-means, because a single mean would poorly represent a
language written in multiple scripts or registers. A text too far from its nearest centroid is marked as rejected.

Centroids are stored as sparse vectors in a materialized table and scored one bounded block at a time, so the model
supports any number of languages. A block holds `BLOCK_CENTROIDS` centroids by default, and each additional block costs
another pass over the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmine.llm.frames import lottery, repartition_if_small, clean_text
from snagmine.llm.tasks import map_column_batches, share
from snagmine.operators.lookup import lookup_join
from snagmine.operators.numbering import number_rows, top_per_group
from snagmine.scratch import materialize

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 16
N_BUCKETS = 1 << BUCKET_BITS
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Limits model memory per task; each dense centroid takes 256 KiB.
BLOCK_CENTROIDS = 256
KMEANS_PASSES = 6
# A centroid's rejection threshold is ACCEPTED_SHARE times the FURTHEST_MEMBERS quantile of its members' similarities.
ACCEPTED_SHARE, FURTHEST_MEMBERS = 0.6, 0.02
CENTROID_SCHEMA = (
    "lang string, buckets array<int>, weights array<float>, least_cosine double"
)


@dataclass(frozen=True)
class CentroidBlock:
    """A block of `CENTROID_SCHEMA` rows, sorted by language, used to classify texts."""

    idf: np.ndarray
    rows: pa.Table

    @cached_property
    def languages(self) -> list[str]:
        return self.rows["lang"].to_pylist()

    @cached_property
    def least_cosines(self) -> np.ndarray:
        return self.rows["least_cosine"].to_numpy()

    @cached_property
    def centroids(self) -> np.ndarray:
        """Dense matrix with one unit-norm column per centroid. Built lazily so only the sparse rows are serialized."""
        dense = np.zeros((N_BUCKETS, len(self.rows)), np.float32)
        for column, (buckets, weights) in enumerate(
            zip(self.rows["buckets"], self.rows["weights"])
        ):
            dense[buckets.values.to_numpy(), column] = weights.values.to_numpy()
        return dense

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity, and whether the text is rejected."""
        buckets, weights = unit_vector(text, self.idf)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids.take(buckets, axis=0)
        best = cosines.argmax()
        return (
            self.languages[best],
            min(float(cosines[best]), 1.0),
            bool(cosines[best] < self.least_cosines[best]),
        )


@dataclass(frozen=True)
class LanguageModel:
    """N-gram IDF weights and a materialized `CENTROID_SCHEMA` table with a zero-based ``number`` column."""

    idf: np.ndarray
    centroids: DataFrame

    def block(self, start: int = 0, size: int = BLOCK_CENTROIDS) -> CentroidBlock:
        """Collect up to `size` centroids to the driver, beginning at number `start`."""
        block_df = self.centroids.filter(
            F.col("number").between(start, start + size - 1)
        )
        return CentroidBlock(self.idf, block_df.toArrow().sort_by("number"))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets and counts of the character 2- to 4-grams of a text's lowercased words."""
    codepoints = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codepoints.view("<U1"))
    follows_letter = np.append(True, is_letter[:-1])
    codepoints = np.where(is_letter, codepoints, np.uint32(ord(" ")))[
        is_letter | follows_letter
    ]
    hashes, buckets = codepoints * HASH_MULTIPLIER, []
    for length in range(2, LONGEST_NGRAM + 1):
        hashes = (hashes[:-1] + codepoints[length - 1 :]) * HASH_MULTIPLIER
        buckets.append(hashes >> (32 - BUCKET_BITS))
    return np.unique(np.concatenate(buckets), return_counts=True)


def unit_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets and weights of a text's L2-normalized TF-IDF vector, using sublinear term frequencies."""
    buckets, counts = ngram_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, weights / np.linalg.norm(weights)


def fit_language_model(
    labeled: DataFrame, *, n_centroids: int = 4, max_examples: int = 2000
) -> LanguageModel:
    """Fit a model on the ``(doc_id, text, lang)`` rows that have a language label and at least one letter.

    Document frequencies are computed over all of these rows. Each language's centroids are fitted on a sample of at
    most `max_examples` texts. ``doc_id`` is only used for sampling and may be null or duplicated. Long texts are not
    truncated. Empty input produces a model that always predicts ``und``.
    """
    labeled = labeled.filter(F.col("lang").isNotNull()).select(
        "doc_id", F.col("lang").cast("string"), clean_text()
    )
    lang_counts = materialize(labeled.groupBy("lang").count())

    partial_counts = repartition_if_small(labeled.select("text")).mapInArrow(
        _document_frequencies, "bucket int, n bigint"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    doc_freqs = np.zeros(N_BUCKETS)
    doc_freqs[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    idf = (
        1
        + np.log(
            (1 + (lang_counts.agg(F.sum("count")).first()[0] or 0)) / (1 + doc_freqs)
        )
    ).astype(np.float32)

    sample_key = lottery("doc_id", "text")
    sampled = lookup_join(labeled, lang_counts, "lang", frequencies=lang_counts).filter(
        sample_key * F.col("count") < max_examples
    )
    examples = top_per_group(
        sampled, ["lang"], [sample_key, "text"], max_examples, "turn"
    )
    centroids = examples.groupBy("lang").applyInArrow(
        lambda group: _fit_centroids(group, idf, n_centroids), CENTROID_SCHEMA
    )
    return LanguageModel(
        idf,
        number_rows(
            materialize(centroids),
            ["lang", "least_cosine"],
            "number",
            data_type="bigint",
        ),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, block_size: int = BLOCK_CENTROIDS
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, rejected)`` for each ``(doc_id, text)`` row; other columns are ignored.

    ``score`` is the cosine similarity between the full text and the nearest centroid, with ties broken alphabetically
    by language. A ``rejected`` text is probably in an unknown language, but is still labeled with the nearest one.
    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Duplicate
    rows are preserved, and empty input gives empty output. `block_size` only affects performance.
    """
    texts = repartition_if_small(documents.select("doc_id", clean_text()))
    n_centroids = model.centroids.count()
    if n_centroids <= block_size:
        return _nearest_in_block(texts, model.block(0, block_size))
    indexed_texts = materialize(
        texts.withColumn("row", F.monotonically_increasing_id())
    )
    blocks = (
        model.block(start, block_size) for start in range(0, n_centroids, block_size)
    )
    candidates = reduce(
        DataFrame.union,
        (materialize(_nearest_in_block(indexed_texts, block)) for block in blocks),
    )
    best = F.min(F.struct(-F.col("score"), "lang_pred", "rejected", "score")).alias(
        "best"
    )
    return (
        candidates.groupBy("row", "doc_id")
        .agg(best)
        .select("doc_id", "best.lang_pred", "best.score", "best.rejected")
    )


def _nearest_in_block(texts: DataFrame, block: CentroidBlock) -> DataFrame:
    shared_block = share(texts.sparkSession, block)

    def classify_batch(batch: pa.Array) -> list:
        return list(zip(*map(shared_block.value.classify, batch.to_pylist())))

    return map_column_batches(
        texts,
        "text",
        classify_batch,
        "lang_pred string, score double, rejected boolean",
    )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            np.add.at(counts, ngram_counts(text.as_py())[0], 1)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts).astype(np.int32), "n": counts[counts > 0]}
    )


def _fit_centroids(examples: pa.Table, idf: np.ndarray, n_centroids: int) -> pa.Table:
    """Run spherical k-means for one language with random partition initialization. Empty clusters are dropped."""
    texts = (text.as_py() for text in examples.sort_by("turn")["text"])
    vectors = [
        vector for vector in map(partial(unit_vector, idf=idf), texts) if len(vector[0])
    ]
    centroids, thresholds = np.zeros((0, N_BUCKETS), np.float32), []
    if vectors:
        assignments = np.arange(len(vectors)) % n_centroids
        for _ in range(KMEANS_PASSES):
            centroids = np.zeros((n_centroids, N_BUCKETS), np.float32)
            for cluster, (buckets, weights) in zip(assignments, vectors):
                np.add.at(centroids[cluster], buckets, weights)
            centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
            centroids_t = centroids.T.copy()
            cosines = np.array(
                [
                    weights @ centroids_t.take(buckets, axis=0)
                    for buckets, weights in vectors
                ]
            )
            assignments = cosines.argmax(axis=1)
        nonempty_clusters = np.unique(assignments)
        thresholds = [
            ACCEPTED_SHARE * np.quantile(cosines[assignments == c, c], FURTHEST_MEMBERS)
            for c in nonempty_clusters
        ]
        centroids = centroids[nonempty_clusters]
    return pa.table(
        {
            "lang": pa.repeat(examples["lang"][0], len(thresholds)),
            "buckets": pa.array(
                [np.flatnonzero(row).astype(np.int32) for row in centroids],
                pa.list_(pa.int32()),
            ),
            "weights": pa.array(
                [row[row != 0] for row in centroids], pa.list_(pa.float32())
            ),
            "least_cosine": np.array(thresholds, np.float64),
        }
    )
