"""Document quality scoring with hierarchical empirical Bayes over corpus, host, path and document.

A classifier scores the text of each document. These scores, or labels where available, are aggregated into a rate of
good documents per host and per path within a host. Host rates are shrunk toward the corpus rate and path rates toward
their host's rate. Shrinkage is stronger for smaller groups and when rates vary less across the corpus.
The shrunk leave-one-out rate is the document's prior, which is then updated with the evidence from its text.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.llm.frames import (
    bounded_sample,
    document_key,
    repartition_if_small,
    nest_input_columns,
    text_key,
    restore_input_columns,
    clean_text,
)
from snagmine.llm.quality_signals import (
    N_SIGNALS,
    TextClassifier,
    fit_text_classifier,
    text_signals,
)
from snagmine.llm.tasks import map_column_batches
from snagmine.operators.lookup import lookup_join
from snagmine.scratch import materialize

# Prior strength in document pseudo-counts, for maximal and zero between-group variance respectively.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1e6


def url_host(url: Column) -> Column:
    """Extract a URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Extract the first directory of a URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return ``(doc_id, text_key, text_score, host_rate, path_rate, score, keep)`` for each ``(doc_id, text)`` row.

    `labels` is ``(doc_id, quality)``, with 1 for good and 0 for bad. Null labels are ignored and multiple labels for
    an id are averaged. The classifier is trained on at most `max_examples` labelled texts, but rates use all documents.
    ``score`` is the posterior probability that the document is good, and ``keep`` is true if it is at least
    `threshold`. ``text_key`` is a hash of the text that distinguishes rows with a duplicate or null id.

    Null or blank texts score 0 and are excluded from the rates. A null `host` or `path` forms its own group, and
    duplicate rows each count toward the rates. Without labels, every non-blank text scores 0.5. Long texts are not
    truncated, other columns are ignored, and empty input produces empty output.
    """
    site_keys = [
        F.xxhash64(host).alias("host"),
        F.xxhash64(F.xxhash64(host), path).alias("path"),
    ]
    texts = repartition_if_small(
        documents.select(
            "doc_id", text_key(), *site_keys, clean_text().cast("binary").alias("text")
        )
    )
    features = map_column_batches(
        texts,
        "text",
        lambda batch: [[*map(text_signals, batch.to_pylist())]],
        "signals array<float>",
    )
    avg_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    features = materialize(
        lookup_join(materialize(features), materialize(avg_labels), "doc_id", "left")
    )

    classifier = _fit_classifier(features, max_examples)
    predictions = map_column_batches(
        features,
        "signals",
        lambda signals: [_log_likelihood_ratios(classifier, signals)],
        "evidence double",
    )
    predictions = materialize(
        predictions.withColumn(
            "text_score", _updated(F.lit(classifier.base_rate))
        ).withColumn(
            "vote", F.when(F.isnotnull("evidence"), F.coalesce("label", "text_score"))
        )
    )
    scored = _with_site_rates(predictions).withColumn(
        "score", _updated(F.col("path_rate"))
    )
    keep = (F.col("score") >= threshold).alias("keep")
    return scored.select(
        "doc_id", "text_key", "text_score", "host_rate", "path_rate", "score", keep
    )


def drop_low_quality(documents: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter documents to those marked ``keep`` in `scores`, preserving all columns.

    Different texts with a duplicate or null id are filtered independently. Rows with the same id and text are all
    retained if any of them is marked ``keep``.
    """
    retained_keys = scores.filter("keep").select(
        F.struct("doc_id", "text_key").alias("key")
    )
    return restore_input_columns(
        nest_input_columns(documents, document_key()).join(
            retained_keys, "key", "left_semi"
        ),
        {},
    )


def prior_strength(groups: DataFrame, n_parents: int, corpus_rate: float) -> float:
    """Estimate prior strength, in document pseudo-counts, from the dispersion of ``(n, good)`` around ``parent_rate``.

    Uses the beta-binomial method of moments: variance beyond sampling noise is attributed to real group differences.
    """
    sum_of_squares, n_groups, effective_size = groups.agg(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("parent_rate")) ** 2),
        F.count("*"),
        F.sum(F.col("n") * (1 - F.col("n") / F.col("parent_n"))),
    ).first()
    if n_groups <= n_parents:
        return STRONGEST_PRIOR
    correlation = (
        sum_of_squares / (corpus_rate * (1 - corpus_rate)) - (n_groups - n_parents)
    ) / effective_size
    return min(
        max(1 / correlation - 1, WEAKEST_PRIOR) if correlation > 0 else math.inf,
        STRONGEST_PRIOR,
    )


def _fit_classifier(features: DataFrame, max_examples: int) -> TextClassifier:
    labelled = features.select("doc_id", "label", "signals").dropna()
    examples = bounded_sample(labelled, "doc_id", max_examples).toArrow()
    return fit_text_classifier(
        _to_feature_matrix(examples["signals"].combine_chunks()),
        examples["label"].to_numpy(),
    )


def _to_feature_matrix(signals: pa.ListArray) -> np.ndarray:
    return signals.flatten().to_numpy().reshape(-1, N_SIGNALS).astype(np.float64)


def _log_likelihood_ratios(
    classifier: TextClassifier, signals: pa.ListArray
) -> np.ma.MaskedArray:
    log_ratios = np.ma.masked_all(len(signals))
    log_ratios[np.flatnonzero(signals.is_valid())] = classifier.evidence(
        _to_feature_matrix(signals)
    )
    return log_ratios


def _updated(prior: Column) -> Column:
    """Compute the posterior from `prior` and the log-likelihood ratio in ``evidence``, or 0 if that is null."""
    return F.coalesce(
        prior / (prior + (1 - prior) * F.exp(-F.col("evidence"))), F.lit(0.0)
    )


def _with_site_rates(predictions: DataFrame) -> DataFrame:
    """Add each document's leave-one-out posterior ``host_rate`` and ``path_rate``."""
    grouped_by_path = predictions.filter(F.isnotnull("vote")).groupBy("host", "path")
    path_stats = materialize(
        grouped_by_path.agg(F.count("*").alias("n"), F.sum("vote").alias("good"))
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
        )
    )
    n_hosts, n_docs, n_good = (
        total or 0
        for total in host_stats.agg(
            F.count("*"), F.sum("host_n"), F.sum("host_good")
        ).first()
    )
    corpus_rate = (n_good + 1) / (n_docs + 2)

    host_groups = host_stats.toDF("host", "n", "good").withColumns(
        {"parent_n": F.lit(n_docs), "parent_rate": F.lit(corpus_rate)}
    )
    host_strength = prior_strength(host_groups, 1, corpus_rate)
    path_stats = materialize(lookup_join(path_stats, host_stats, "host").drop("host"))
    path_groups = path_stats.withColumns(
        {
            "parent_n": F.col("host_n"),
            "parent_rate": F.col("host_good") / F.col("host_n"),
        }
    )
    path_strength = prior_strength(path_groups, n_hosts, corpus_rate)

    def shrink_rate(
        good_col: str, count_col: str, prior_rate: Column, strength: float
    ) -> Column:
        n_good_others = F.zeroifnull(good_col) - F.zeroifnull("vote")
        n_others = F.zeroifnull(count_col) - F.isnotnull("vote").cast("int")
        return (n_good_others + strength * prior_rate) / (n_others + strength)

    with_rates = lookup_join(predictions, path_stats, "path", "left")
    with_rates = with_rates.withColumn(
        "host_rate",
        shrink_rate("host_good", "host_n", F.lit(corpus_rate), host_strength),
    )
    return with_rates.withColumn(
        "path_rate", shrink_rate("good", "n", F.col("host_rate"), path_strength)
    )
