"""Latent Dirichlet allocation for vocabularies that may not fit on one machine.

The model is fitted by MAP expectation-maximisation (Asuncion et al., "On Smoothing and Inference for
Topic Models", 2009). ``pyspark.ml``'s LDA is not used because its topics can only be read by collecting them
on one machine. Here only the most frequent terms (the head) are broadcast. The long tail stays in a table and
is joined to the documents; since it excludes the frequent terms, that join has no hot keys.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snagmine.folders import is_committed
from snagmine.functions.arrays import array_sum, collect_sorted_list
from snagmine.operators import topic_batches
from snagmine.operators.lookup import lookup_join, task_count
from snagmine.operators.numbering import number_rows
from snagmine.scratch import RollingCheckpointer, create_local_df, materialize
from snagmine.sources.tables import read_output, write_output

N_TOPICS = 5
MAX_PASSES = 30
# Each prior is 1 plus its mass divided by the number of topics or terms, respectively.
TOPIC_PRIOR_MASS = 50
TERM_PRIOR_MASS = 200

# Maximum number of probabilities broadcast across all passes of a fit: 32 MB of doubles.
BROADCAST_VALUES = 4_000_000
# Iterations used to update a document's topic distribution in each training pass, and at inference time.
FITTING_STEPS = 5
INFERENCE_STEPS = 30

COUNTS_BY_TERM = "term string, counts array<double>"
_COUNTS_BY_ID = "term_id int, counts array<double>"
_PARAMETERS = "totals array<double>, vocab_size bigint, alpha double, beta double"


def corpus_priors(corpus: DataFrame, n_topics: int = N_TOPICS) -> DataFrame:
    """Return one row with ``n_docs``, ``vocab_size`` and the symmetric priors ``alpha`` and ``beta``."""
    vocab_size = F.count_distinct("col")
    return corpus.select(F.posexplode_outer("terms")).agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_docs"),
        vocab_size.alias("vocab_size"),
        F.lit(TOPIC_PRIOR_MASS / n_topics + 1).alias("alpha"),
        (F.try_divide(F.lit(TERM_PRIOR_MASS), vocab_size) + 1).alias("beta"),
    )


def summed_counts(n_topics: int) -> Column:
    """Sum the ``counts`` arrays element-wise, giving one total per topic."""
    sums = (
        F.coalesce(F.sum(F.get("counts", topic)), F.lit(0.0))
        for topic in range(n_topics)
    )
    return F.array(*sums).alias("counts")


def _probabilities(totals: list[float], vocab_size: int, beta: float) -> Column:
    """Compute a term's smoothed probability under each topic from its ``counts``."""
    divisors = (total + vocab_size * (beta - 1) for total in totals)
    return F.array(
        *(
            (F.get("counts", topic) + (beta - 1)) / divisor
            for topic, divisor in enumerate(divisors)
        )
    )


def _head_size(n_topics: int, vocab_size: int, broadcast_values: int) -> int:
    """Return the number of terms to broadcast. Term ids are frequency ranks, so the head is all ids below it."""
    return min(vocab_size, max(1, broadcast_values // n_topics))


@dataclass(frozen=True)
class _SplitTopics:
    """Topic-term probabilities for one pass: a broadcast head, and a tail table for any remaining terms."""

    head: Broadcast
    tail: DataFrame | None

    @classmethod
    def of(
        cls,
        counts: DataFrame,
        n_topics: int,
        vocab_size: int,
        beta: float,
        head_size: int,
    ) -> Self:
        """Split ``(term_id, counts)`` into head and tail probabilities.

        `counts` is read once if the head covers the whole vocabulary. Otherwise it should be materialized first.
        """
        rows = (
            counts.filter(F.col("term_id") < head_size)
            .select("term_id", "counts")
            .toArrow()
        )
        head_counts = np.zeros((n_topics, head_size))
        head_counts[:, rows["term_id"].to_numpy()] = topic_batches.as_matrix(
            rows["counts"].combine_chunks(), n_topics
        )

        totals = head_counts.sum(axis=1).tolist()
        tail = None
        if head_size < vocab_size:
            totals = counts.select(summed_counts(n_topics)).first()[0]
            probabilities = _probabilities(totals, vocab_size, beta).alias(
                "probabilities"
            )
            tail = counts.filter(F.col("term_id") >= head_size).select(
                "term_id", probabilities
            )
        head = (head_counts + (beta - 1)) / (
            np.array(totals)[:, None] + vocab_size * (beta - 1)
        )
        return cls(counts.sparkSession.sparkContext.broadcast(head), tail)


@dataclass(frozen=True)
class _SplitVectors:
    """Vectors split into those with only head terms and those with tail terms, if any, plus their tail entries."""

    within_head: DataFrame
    reaching: DataFrame | None = None
    tail_entries: DataFrame | None = None
    n_parts: int | None = None

    @classmethod
    def of(cls, vectors: DataFrame, vocab_size: int, head_size: int) -> Self:
        if head_size == vocab_size:
            return cls(vectors)
        has_tail_terms = F.element_at("indices", -1) >= head_size
        entries = vectors.select("id", F.explode("indices").alias("term_id")).filter(
            F.col("term_id") >= head_size
        )
        # Each task emits its own head counts on every pass, so use no more partitions than the vectors need.
        n_partitions = min(
            task_count(vectors),
            int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        return cls(
            vectors.filter(~has_tail_terms),
            vectors.filter(has_tail_terms),
            entries,
            n_partitions,
        )

    @contextmanager
    def laid_out(self) -> Iterator[Self]:
        """Persist both tail tables, partitioned and sorted by join key, to avoid reshuffling them on each pass."""
        if self.reaching is None:
            yield self
            return
        join_inputs = ((self.reaching, "id"), (self.tail_entries, "term_id"))
        persisted = [
            df.repartition(self.n_parts, key).sortWithinPartitions(key).persist()
            for df, key in join_inputs
        ]
        try:
            yield type(self)(self.within_head, *persisted, self.n_parts)
        finally:
            for df in persisted:
                df.unpersist()

    def apply(
        self,
        func: Callable,
        topics: _SplitTopics,
        alpha: float,
        steps: int,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply a `topic_batches` function to the vectors using ``mapInArrow``."""
        head = topics.head
        vectors = self.within_head.withColumn("tail", F.array().cast("array<double>"))
        if self.reaching is not None:
            tail_probabilities = F.flatten(
                collect_sorted_list(F.col("probabilities"), F.col("term_id"))
            ).alias("tail")
            # Use a sort-merge join, since a broadcast join would collect the tail on the driver in every pass.
            entries = self.tail_entries.join(topics.tail.hint("merge"), "term_id")
            tails = (
                entries.repartition(self.n_parts, "id")
                .groupBy("id")
                .agg(tail_probabilities)
            )
            vectors = vectors.unionByName(self.reaching.join(tails.hint("merge"), "id"))
        return vectors.mapInArrow(
            lambda batches: func(batches, head.value, alpha, steps), schema
        )


@dataclass(frozen=True)
class TopicModel:
    """An LDA model stored as the expected per-topic counts of each term.

    `terms` is ``(term, term_id, counts)`` and `totals` sums ``counts``. `beta` is None if the vocabulary is empty.
    """

    terms: DataFrame
    totals: list[float]
    vocab_size: int
    alpha: float
    beta: float | None

    @classmethod
    def of(
        cls, terms: DataFrame, n_topics: int, alpha: float, beta: float | None
    ) -> Self:
        """Build a model by materializing the full vocabulary's counts and computing the per-topic totals."""
        materialized = materialize(terms)
        return cls(
            materialized,
            *materialized.select(summed_counts(n_topics), F.count("*")).first(),
            alpha,
            beta,
        )

    @property
    def n_topics(self) -> int:
        return len(self.totals)

    def weights(self) -> DataFrame:
        """Return ``(topic, term, term_id, weight)`` with weights summing to 1 per topic; empty if all counts are 0."""
        probabilities = F.array().cast("array<double>")
        if any(self.totals):
            probabilities = _probabilities(self.totals, self.vocab_size, self.beta)
        exploded = self.terms.select(
            "*", F.posexplode(probabilities).alias("topic", "weight")
        )
        return exploded.select("topic", *self.terms.drop("counts").columns, "weight")

    def top_terms(self, limit: int | None = None) -> DataFrame:
        """Return ``(topic, term_rank, term, weight)`` for the top `limit` terms of each topic.

        `limit` defaults to the vocabulary size divided by the number of topics.
        """
        limit = limit or max(1, self.vocab_size // self.n_topics)
        # Terms with a zero count in a topic all tie. Break ties by hash so topics are not padded with the same terms.
        order = [F.desc("weight"), F.xxhash64("topic", "term"), "term"]
        ranked = number_rows(
            self.weights().drop("term_id"), order, "term_rank", within="topic", start=1
        )
        return ranked.filter(F.col("term_rank") <= limit).select(
            "topic", "term_rank", "term", "weight"
        )

    def with_shares(
        self, vectors: DataFrame, broadcast_values: int = BROADCAST_VALUES
    ) -> DataFrame:
        """Add the topic distribution ``shares`` and the resulting ``log_likelihood`` to non-empty vectors."""
        null = F.lit(None)
        unscored = vectors.withColumns(
            {
                "shares": null.cast("array<double>"),
                "log_likelihood": null.cast("double"),
            }
        )
        if not any(self.totals):
            return unscored
        head_size = _head_size(self.n_topics, self.vocab_size, broadcast_values)
        topics = _SplitTopics.of(
            self.terms, self.n_topics, self.vocab_size, self.beta, head_size
        )
        split_vectors = _SplitVectors.of(vectors, self.vocab_size, head_size)
        return split_vectors.apply(
            topic_batches.topic_shares,
            topics,
            self.alpha,
            INFERENCE_STEPS,
            unscored.schema,
        )

    def expected_counts(self, weights: DataFrame, seed: int) -> DataFrame:
        """Return the expected per-topic counts ``(term, counts)`` for documents given as ``(id, term, weight)`` rows.

        Out-of-vocabulary terms carry no topic information and are assigned according to the document's other terms.
        A document with no known terms uses the same seeded initialisation as a fit, so new subjects still get a topic.
        """
        n_topics = self.n_topics
        alpha = self.alpha
        steps = INFERENCE_STEPS
        func = topic_batches.counts_by_term
        known_probs = F.when(
            F.col("counts").isNotNull(),
            _probabilities(self.totals, self.vocab_size, self.beta),
        )
        likelihoods = F.coalesce(
            known_probs, F.array_repeat(F.lit(1.0), n_topics)
        ).alias("odds")
        entry = F.struct(
            "term",
            "weight",
            likelihoods,
            _random_counts(n_topics, seed).alias("seeded"),
        )
        probabilities = F.when(F.col("n_known") > 0, F.col("entries.odds")).otherwise(
            F.col("entries.seeded")
        )
        return (
            lookup_join(weights.filter(F.col("weight") > 0), self.terms, "term", "left")
            .groupBy("id")
            .agg(
                F.collect_list(entry).alias("entries"),
                F.count("counts").alias("n_known"),
            )
            .select("entries.term", "entries.weight", F.flatten(probabilities))
            .toDF("terms", "weights", "probabilities")
            .mapInArrow(
                lambda batches: func(batches, n_topics, alpha, steps), COUNTS_BY_TERM
            )
            .groupBy("term")
            .agg(summed_counts(n_topics))
        )

    def save(self, folder: str) -> Self:
        """Save the model and its vocabulary, and return a copy backed by the saved data."""
        terms = write_output(self.terms, folder, "terms")
        parameters = (self.totals, self.vocab_size, self.alpha, self.beta)
        write_output(
            create_local_df(terms.sparkSession, [parameters], _PARAMETERS),
            folder,
            "parameters",
        )
        return replace(self, terms=terms)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            read_output(spark, folder, "terms"),
            *read_output(spark, folder, "parameters").first(),
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return is_committed(spark, f"{folder}/parameters")


def fit_topics(
    vectors: DataFrame,
    vocabulary: DataFrame,
    *,
    seed: int,
    n_topics: int = N_TOPICS,
    max_passes: int = MAX_PASSES,
    broadcast_values: int = BROADCAST_VALUES,
) -> TopicModel:
    """Fit a topic model to non-empty ``(id, indices, weights)`` vectors, treating the weights as counts.

    There is no early stopping, and each pass reads `vectors` once. The model depends on `seed`, but not on partitioning
    or `broadcast_values`. That budget is divided among the passes, since each one collects and rebroadcasts the head.
    """
    vocab_size = vocabulary.count()
    alpha = TOPIC_PRIOR_MASS / n_topics + 1
    beta = TERM_PRIOR_MASS / vocab_size + 1 if vocab_size else None
    terms = vocabulary.select("term", "term_id")
    zero_counts = F.array_repeat(F.lit(0.0), n_topics)
    counts_agg = summed_counts(n_topics)
    if vectors.isEmpty():
        return TopicModel.of(
            terms.withColumn("counts", zero_counts), n_topics, alpha, beta
        )

    counts = terms.select("term_id", _random_counts(n_topics, seed).alias("counts"))
    head_size = _head_size(n_topics, vocab_size, broadcast_values // max(max_passes, 1))
    checkpointer = RollingCheckpointer()
    previous_topics = None
    with _SplitVectors.of(vectors, vocab_size, head_size).laid_out() as split_vectors:
        for _ in range(max_passes):
            counts = checkpointer.store(counts) if head_size < vocab_size else counts
            topics = _SplitTopics.of(counts, n_topics, vocab_size, beta, head_size)
            if previous_topics:
                previous_topics.head.destroy()
            partials = split_vectors.apply(
                topic_batches.counts_by_id, topics, alpha, FITTING_STEPS, _COUNTS_BY_ID
            )
            counts, previous_topics = (
                partials.groupBy("term_id").agg(counts_agg),
                topics,
            )
        fitted = terms.join(counts, "term_id", "left").withColumn(
            "counts", F.coalesce("counts", zero_counts)
        )
        return TopicModel.of(
            fitted.select("term", "term_id", "counts"), n_topics, alpha, beta
        )


def _random_counts(n_topics: int, seed: int) -> Column:
    """Generate exponentially distributed initial counts that depend only on the term, topic and seed."""
    modulus = 2**32
    hashes = (
        F.pmod(F.xxhash64("term", F.lit(topic), F.lit(seed)), F.lit(modulus))
        for topic in range(n_topics)
    )
    return F.array(*(-F.log((hash_value + 0.5) / modulus) for hash_value in hashes))


def bug_topic_shares(
    corpus: DataFrame, vectors: DataFrame, model: TopicModel
) -> DataFrame:
    """Return ``(id, total_weight, shares, top_topic)``. Bugs with no weight get uniform shares and a null top topic."""
    distributions = model.with_shares(vectors).select(
        "id",
        array_sum(F.col("weights")).alias("total_weight"),
        "shares",
        (F.array_position("shares", F.array_max("shares")) - 1)
        .cast("int")
        .alias("top_topic"),
    )
    uniform_shares = F.array_repeat(F.lit(1 / model.n_topics), model.n_topics)
    all_bugs = (
        corpus.select("id")
        .join(distributions, "id", "left")
        .fillna({"total_weight": 0.0})
    )
    return all_bugs.withColumn("shares", F.coalesce("shares", uniform_shares))


def perplexity(vectors: DataFrame, model: TopicModel) -> DataFrame:
    """Return one row with the ``perplexity`` per unit of weight, a single-topic ``baseline`` and their ``ratio``."""
    weight = F.col("weight")
    term_weights = model.terms.select(
        array_sum(F.col("counts")).alias("weight")
    ).filter(weight > 0)
    baseline = term_weights.select(
        F.sum(weight) / F.exp(F.sum(weight * F.log(weight)) / F.sum(weight))
    )
    model_perplexity = F.exp(
        -F.sum("log_likelihood") / F.sum(array_sum(F.col("weights")))
    )
    return (
        model.with_shares(vectors)
        .select(model_perplexity.alias("perplexity"))
        .withColumn("baseline", baseline.scalar())
        .withColumn("ratio", F.col("perplexity") / F.col("baseline"))
    )
