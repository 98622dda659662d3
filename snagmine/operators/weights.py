"""Compute heuristic term weights that estimate how informative each term is about a bug."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snagmine.functions.text import raw_words
from snagmine.operators.lookup import lookup_join
from snagmine.operators.numbering import top_per_group

# Each bonus applies at most once per term: for more than 3 occurrences, for more than 7 characters, for
# the cleaned term appearing verbatim in the description, and for it appearing verbatim in the resolution.
REPEATED_ABOVE = 3
LONG_ABOVE = 7
REPEATED_BONUS = 10.0
LONG_BONUS = 100.0
DESCRIPTION_BONUS = 1000.0
RESOLUTION_BONUS = 10000.0


def _term_bonus_structs(terms: Column, occurrences: int, bonus: float) -> Column:
    return F.transform(
        terms,
        lambda term: F.struct(
            term.alias("term"),
            F.lit(occurrences).alias("n"),
            F.lit(bonus).alias("bonus"),
        ),
    )


def term_weights(corpus: DataFrame, key_cols: Sequence[str] = ("id",)) -> DataFrame:
    """Return `key_cols`, ``term``, ``tf`` and ``weight`` for a corpus with ``short_desc`` and ``resolution``."""
    terms = F.col("terms")
    contributions = F.concat(
        _term_bonus_structs(terms, 1, 0.0),
        _term_bonus_structs(
            F.array_intersect(terms, raw_words(F.col("short_desc"))),
            0,
            DESCRIPTION_BONUS,
        ),
        _term_bonus_structs(
            F.array_intersect(terms, raw_words(F.col("resolution"))),
            0,
            RESOLUTION_BONUS,
        ),
    )
    tf = F.sum("n")
    weight = (
        F.sum("bonus")
        + F.when(tf > REPEATED_ABOVE, REPEATED_BONUS).otherwise(0.0)
        + F.when(F.length("term") > LONG_ABOVE, LONG_BONUS).otherwise(0.0)
    )
    return (
        corpus.select(*key_cols, F.inline(contributions))
        .groupBy(*key_cols, "term")
        .agg(tf.alias("tf"), weight.alias("weight"))
    )


def weight_vectors(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build a sparse vector ``(id, indices, weights)`` for each bug with at least one positive term weight."""
    positive_weights = weights.filter(F.col("weight") > 0).select(
        "id", "term", "weight"
    )
    frequencies = vocabulary.select("term", F.col("n_bugs").alias("count"))
    indexed = lookup_join(
        positive_weights,
        vocabulary.select("term", "term_id"),
        "term",
        frequencies=frequencies,
    )
    vectors = indexed.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("term_id", "weight"))).alias("v")
    )
    return vectors.select(
        "id", F.col("v.term_id").alias("indices"), F.col("v.weight").alias("weights")
    )


def bug_vectors(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(id, vector_size, indices, weights)`` for every bug; the arrays are empty if no weight is positive."""
    repartitioned = corpus.repartition("id")
    vectors = weight_vectors(term_weights(repartitioned), vocabulary)
    return (
        repartitioned.select("id")
        .join(vectors, "id", "left")
        .select(
            "id",
            vocabulary.select(F.count("*").cast("int")).scalar().alias("vector_size"),
            F.coalesce("indices", F.array()).alias("indices"),
            F.coalesce("weights", F.array()).alias("weights"),
        )
    )


def as_ml_vectors(vectors: DataFrame) -> DataFrame:
    """Convert `bug_vectors` output to ``(id, features)`` with sparse vectors for ``pyspark.ml`` estimators."""
    # No built-in function creates a sparse vector, but a JSON round trip can, and it keeps the rows in the JVM.
    fields = {
        "type": F.lit(0),
        "size": F.col("vector_size"),
        "indices": F.col("indices"),
        "values": F.col("weights"),
    }
    sparse_struct = F.struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("features")
    parsed = F.from_json(
        F.to_json(F.struct(sparse_struct)), StructType().add("features", VectorUDT())
    )
    return vectors.select("id", parsed["features"].alias("features"))


def top_weighted_terms(
    corpus: DataFrame, group_col: str = "product", limit: int = 10
) -> DataFrame:
    """Return the top `limit` terms per group by total weight."""
    weights = term_weights(
        corpus.filter(F.col(group_col).isNotNull()), ["id", group_col]
    )
    totals = weights.groupBy(group_col, "term").agg(
        F.sum("weight").alias("total_weight"), F.count("*").alias("n_bugs")
    )
    ranked = top_per_group(
        totals, [group_col], [F.desc("total_weight"), "term"], limit, "term_rank"
    )
    return ranked.select(group_col, "term_rank", "term", "total_weight", "n_bugs")
