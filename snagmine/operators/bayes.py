"""Multinomial naive Bayes with the model stored as two tables.

``pyspark.ml`` keeps a dense class-by-term matrix on one machine, which does not scale to a vocabulary of
one-off codes. This module stores only the observed (class, term) pairs and scores documents with a join.

With few classes, the joined rows are aggregated with one sum per class, which allows partial aggregation before the
shuffle. With many classes, common terms have large rows, so documents are scored in blocks. The model rows needed by
the most blocks are broadcast, up to a size limit, and each remaining row is sent once to every block with its term.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.folders import is_committed
from snagmine.functions.arrays import let
from snagmine.functions.geometry import TIE_TOLERANCE
from snagmine.operators.class_blocks import predict_classes
from snagmine.operators.lookup import fits_broadcast, lookup_join
from snagmine.operators.numbering import number_rows
from snagmine.scratch import materialize
from snagmine.sources.tables import read_output, write_output

SMOOTHING = 1.0
# Maximum number of classes scored with a per-term bitmask and one sum per class. Affects performance only.
FEW_CLASSES = 64
# Approximate number of terms per document block when there are more classes. Affects performance only.
BLOCK_TERMS = 1 << 18
# Maximum size in bytes of the model rows broadcast to these blocks. Affects performance only.
BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted classifier, or one classifier per group of the columns in `by`.

    `classes` has ``label``, ``n_docs``, ``log_prior`` and ``log_unseen``, the log likelihood of a training
    term not seen in the class. `terms` has ``term`` and ``evidence``, which lists for each class containing
    the term its ``label``, the count ``tf`` and ``gain``, the log likelihood minus ``log_unseen``. ``log_prior``
    and ``log_unseen`` are denormalized into ``evidence``, so that a document can be scored from its term rows alone.
    """

    classes: DataFrame
    terms: DataFrame
    by: tuple[str, ...] = ()

    @property
    def label_type(self) -> str:
        return self.classes.schema["label"].dataType.simpleString()

    def likelihoods(self) -> DataFrame:
        """Return ``(label, term, tf, log_likelihood, log_prior, log_unseen)`` for the terms of each class."""
        pairs = self.terms.select(*self.by, "term", F.inline("evidence"))
        log_likelihood = (F.col("log_unseen") + F.col("gain")).alias("log_likelihood")
        return pairs.select(
            *self.by, "label", "term", "tf", log_likelihood, "log_prior", "log_unseen"
        )

    def classify(self, documents: DataFrame) -> DataFrame:
        """Classify documents, replacing ``terms`` with ``n_known``, ``predicted`` and ``score``.

        The other columns must uniquely identify a document. Unknown terms are ignored, so a document with no known
        terms is scored by the prior alone. Ties go to the smallest label. An empty model predicts null.
        """
        keys = documents.drop("terms").columns
        if not 0 < len(self._first_labels) <= FEW_CLASSES:
            return self._classify_in_blocks(documents, keys)
        if not fits_broadcast(self.terms):
            # Without a broadcast, the join strategy depends on the size and keys of the documents.
            documents = materialize(documents)
        prediction = F.inline(F.array(let(F.col("scores"), _best_label))).alias(
            "predicted", "score"
        )
        return self._score_all(documents, keys).select(*keys, "n_known", prediction)

    @cached_property
    def _first_labels(self) -> list:
        """The sorted labels, limited to just enough to tell whether there are more than `FEW_CLASSES`."""
        return [
            label
            for (label,) in self.classes.select("label")
            .distinct()
            .orderBy("label")
            .take(FEW_CLASSES + 1)
        ]

    def _score_all(self, documents: DataFrame, keys: list[str]) -> DataFrame:
        """Return `keys`, ``n_known`` and ``scores``, a map from every class to its score.

        Each term stores gains only for the classes that contain it, and its bitmask has a bit set for each of them.
        A class's index into the gains array is the number of set bits below its own.
        """
        labels = F.lit(self._first_labels).cast(f"array<{self.label_type}>")

        def label_index(label: Column) -> Column:
            return (F.array_position(labels, label) - 1).cast("int")

        def set_label_bit(mask: Column, label: Column) -> Column:
            return mask.bitwiseOR(
                F.call_function(
                    "shiftleft", F.lit(1).cast("bigint"), label_index(label)
                )
            )

        mask = F.aggregate(
            "evidence.label", F.lit(0).cast("bigint"), set_label_bit
        ).alias("mask")
        packed_terms = self.terms.select(
            *self.by, "term", mask, F.sort_array("evidence")["gain"].alias("gains")
        )
        occurrences = documents.select(*keys, F.explode_outer("terms").alias("term"))
        gain_sums = (
            F.expr(
                f"sum(if(bit_get(mask, {bit}) = 1, gains[bit_count(mask & {(1 << bit) - 1}L)], 0D))"
            )
            for bit in range(len(self._first_labels))
        )
        doc_gains = (
            lookup_join(occurrences, packed_terms, [*self.by, "term"], "left")
            .groupBy(*keys)
            .agg(
                F.count("mask").cast("int").alias("n_known"),
                F.array(*gain_sums).alias("gains"),
            )
        )

        def score_class(entry: Column, gains: Column) -> Column:
            return (
                entry["log_prior"]
                + F.col("n_known") * entry["log_unseen"]
                + gains[entry["place"]]
            )

        class_struct = F.struct(
            "label",
            "log_prior",
            "log_unseen",
            label_index(F.col("label")).alias("place"),
        )
        model_classes = self.classes.groupBy(*self.by).agg(
            F.collect_list(class_struct).alias("classes")
        )
        scores = let(
            F.col("gains"),
            lambda gains: F.transform(
                "classes", lambda entry: score_class(entry, gains)
            ),
        )
        return _with_totals(doc_gains, model_classes, self.by).withColumn(
            "scores", F.map_from_arrays("classes.label", scores)
        )

    def _classify_in_blocks(self, documents: DataFrame, keys: list[str]) -> DataFrame:
        """Classify with any number of classes. Each block receives every class once; terms reference them by index."""
        merged_docs = documents.groupBy(*keys).agg(
            F.flatten(F.collect_list("terms")).alias("terms")
        )
        indexed_docs = materialize(
            merged_docs.withColumn("_row", F.monotonically_increasing_id())
        )
        group_sizes = indexed_docs.groupBy(*self.by).agg(
            F.sum(F.size("terms") + 1).alias("n_terms")
        )
        n_blocks = (
            1 + (group_sizes.select(F.max("n_terms")).first()[0] or 0) // BLOCK_TERMS
        )
        block_keys = [*self.by, "_block"]
        block_docs = indexed_docs.withColumn(
            "_block", F.pmod(F.hash("_row"), F.lit(n_blocks))
        ).select(*block_keys, "_row", "terms")

        indexed_classes = number_rows(
            self.classes.drop("n_docs"), [*self.by, "label"], "_class"
        )
        term_rows = self._rows_for(block_docs, indexed_classes)
        is_broadcast = _should_broadcast(term_rows) if n_blocks > 1 else F.lit(False)
        broadcast_terms = term_rows.sparkSession.sparkContext.broadcast(
            term_rows.filter(is_broadcast).drop(*self.by, "to").toArrow()
        )
        block_terms = (
            term_rows.filter(~is_broadcast)
            .withColumn("_block", F.explode("to"))
            .drop("to")
        )
        block_classes = indexed_classes.withColumn(
            "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        block_models = block_terms.unionByName(block_classes, allowMissingColumns=True)

        def score_block(documents: pa.Table, model: pa.Table) -> pa.Table:
            return predict_classes(documents, model, broadcast_terms.value)

        schema = f"_row bigint, n_known int, predicted {self.label_type}, score double"
        predictions = (
            block_docs.groupBy(*block_keys)
            .cogroup(block_models.groupBy(*block_keys))
            .applyInArrow(score_block, schema)
        )
        return indexed_docs.join(predictions, "_row").select(
            *keys, "n_known", "predicted", "score"
        )

    def _rows_for(self, block_docs: DataFrame, indexed_classes: DataFrame) -> DataFrame:
        """Return each known ``term`` in the documents with its target blocks (``to``), ``classes`` and ``gains``."""
        term_keys = [*self.by, "term"]
        label_keys = [*self.by, "label"]
        occurrences = block_docs.select(
            *self.by, "_block", F.explode("terms").alias("term")
        )
        term_blocks = materialize(
            occurrences.distinct()
            .groupBy(*term_keys)
            .agg(F.collect_list("_block").alias("to"))
        )
        # Never broadcast the model side of the join: its rows are many times larger in memory than on disk.
        required_terms = term_blocks.select(*term_keys).hint(
            "broadcast" if fits_broadcast(term_blocks) else "merge"
        )
        entries = self.terms.join(required_terms, term_keys, "left_semi").select(
            *term_keys, F.inline("evidence")
        )
        gains = lookup_join(
            entries.select(*term_keys, "label", "gain"),
            indexed_classes.select(*label_keys, "_class"),
            label_keys,
        )
        term_evidence = gains.groupBy(*term_keys).agg(
            F.collect_list(F.struct("_class", "gain")).alias("evidence")
        )
        array_cols = F.col("evidence._class").alias("classes"), F.col(
            "evidence.gain"
        ).alias("gains")
        return materialize(
            term_evidence.join(term_blocks.hint("merge"), term_keys).select(
                *term_keys, "to", *array_cols
            )
        )

    def save(self, folder: str) -> Self:
        """Write the model and return the saved copy. The classes table is written last as the completion marker."""
        terms = write_output(self.terms, folder, "terms")
        return replace(
            self, classes=write_output(self.classes, folder, "classes"), terms=terms
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        terms = read_output(spark, folder, "terms")
        return cls(
            read_output(spark, folder, "classes"),
            terms,
            tuple(terms.drop("term", "evidence").columns),
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return is_committed(spark, f"{folder}/classes")


def _term_score_struct(tf: Column, gain: Column) -> Column:
    return F.struct(
        "label", tf.alias("tf"), gain.alias("gain"), "log_prior", "log_unseen"
    )


def _should_broadcast(term_rows: DataFrame) -> Column:
    """Return a predicate selecting the terms needed by the most blocks, up to `BROADCAST_BYTES` in total."""
    # Log-scale buckets stay few at any data size. The hash subdivides them, so that one can be partially broadcast.
    bucket = F.floor(4 * F.log2(F.size("to"))) * 64 + F.pmod(
        F.xxhash64("term"), F.lit(64)
    )
    n_bytes = F.octet_length("term") + 12 * (F.size("classes") + 1).cast("bigint")
    bucket_sizes = sorted(
        term_rows.filter(F.size("to") > 1)
        .groupBy(bucket)
        .agg(F.sum(n_bytes))
        .collect(),
        reverse=True,
    )
    n_selected = sum(
        total <= BROADCAST_BYTES
        for total in accumulate(size for _, size in bucket_sizes)
    )
    return bucket >= bucket_sizes[n_selected - 1][0] if n_selected else F.lit(False)


def _best_label(scores: Column) -> Column:
    """Return the top-scoring label and its score, or null if there is none. Ties go to the smallest label."""

    def break_tie(max_score: Column) -> Column:
        return F.array_min(
            F.map_entries(
                F.map_filter(
                    scores, lambda _, score: score >= max_score - TIE_TOLERANCE
                )
            )
        )

    return let(F.array_max(F.map_values(scores)), break_tie)


def _with_totals(df: DataFrame, totals: DataFrame, by: Sequence[str]) -> DataFrame:
    if by:
        return df.join(totals, list(by), "left")
    return df.withColumns(
        {name: totals.select(name).scalar() for name in totals.columns}
    )


def fit_classifier(
    training: DataFrame, label_col: str, *, smoothing: float = SMOOTHING
) -> NaiveBayes:
    """Fit a model on ``terms`` and the non-null numeric or string column `label_col`. Scans `training` twice."""
    return fit_to_counts(*count_examples(training, label_col), smoothing=smoothing)


def count_examples(
    training: DataFrame, label_col: str, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the counts ``(term, label, tf)`` and ``(label, n_docs, n_terms)`` for each `by` group."""
    examples = training.select(*by, F.col(label_col).alias("label"), "terms")
    occurrences = examples.select(*by, "label", F.explode("terms").alias("term"))
    return (
        occurrences.groupBy(*by, "term", "label").agg(F.count("*").alias("tf")),
        examples.groupBy(*by, "label").agg(
            F.count("*").alias("n_docs"), F.sum(F.size("terms")).alias("n_terms")
        ),
    )


def fit_to_counts(
    term_counts: DataFrame,
    class_sizes: DataFrame,
    *,
    by: Sequence[str] = (),
    smoothing: float = SMOOTHING,
) -> NaiveBayes:
    """Fit a model from the output of `count_examples`, or one model per group if `by` is given."""
    term_counts = materialize(term_counts)
    totals = class_sizes.groupBy(*by).agg(
        F.sum(F.col("n_docs") + smoothing).alias("smoothed_docs")
    )
    vocab_sizes = term_counts.groupBy(*by).agg(
        F.count_distinct("term").alias("vocab_size")
    )
    smoothed_terms = F.col("n_terms") + F.col("vocab_size") * smoothing
    classes = materialize(
        _with_totals(_with_totals(class_sizes, totals, by), vocab_sizes, by).select(
            *by,
            "label",
            "n_docs",
            F.log((F.col("n_docs") + smoothing) / F.col("smoothed_docs")).alias(
                "log_prior"
            ),
            F.when(smoothed_terms > 0, F.log(smoothing / smoothed_terms))
            .otherwise(0.0)
            .alias("log_unseen"),
        )
    )
    evidence = F.collect_list(
        _term_score_struct(F.col("tf"), F.log1p(F.col("tf") / smoothing))
    ).alias("evidence")
    terms = (
        lookup_join(term_counts, classes, [*by, "label"])
        .groupBy(*by, "term")
        .agg(evidence)
    )
    return NaiveBayes(classes, materialize(terms), tuple(by))
