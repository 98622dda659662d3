"""Count, index and compare the terms of a corpus.

One-off codes make the vocabulary grow with the tracker, so it is always handled as a distributed table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.operators.corpus import map_terms
from snagmine.operators.numbering import number_rows
from snagmine.scratch import materialize

# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6% and takes at most 32 KB.
SKETCH_PRECISION = 15


def count_terms(term_counts: DataFrame) -> DataFrame:
    """Return each term's total count and document frequency as ``(term, n, n_bugs)``."""
    return term_counts.groupBy("term").agg(
        F.sum("tf").alias("n"), F.count("*").alias("n_bugs")
    )


def build_vocabulary(term_counts: DataFrame) -> DataFrame:
    """Return ``(term, term_id, n, n_bugs)``, indexed from 0 by descending count and then by term."""
    indexed = number_rows(count_terms(term_counts), [F.desc("n"), "term"], "term_id")
    return indexed.select("term", "term_id", "n", "n_bugs")


def encode_terms(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``term_ids`` by mapping each element of ``terms`` to its vocabulary index."""
    return map_terms(corpus, "terms", vocabulary.select("term", "term_id"), "term_ids")


def decode_terms(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``terms`` by mapping each element of ``term_ids`` back to its term."""
    return map_terms(encoded, "term_ids", vocabulary.select("term_id", "term"), "terms")


def decode_vectors(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Decode sparse vectors to ``(id, term_ids, terms, weights)``, sorting entries by descending weight, then index."""

    def build_sortable_entry(index: Column, weight: Column) -> Column:
        return F.struct(
            (-weight).alias("lightness"),
            index.alias("term_ids"),
            weight.alias("weights"),
        )

    ordered = vectors.select(
        "id",
        F.sort_array(F.zip_with("indices", "weights", build_sortable_entry)).alias(
            "entries"
        ),
    )
    decoded = decode_terms(
        ordered.select("id", "entries.term_ids", "entries.weights"), vocabulary
    )
    return decoded.select("id", "term_ids", "terms", "weights")


def extend_vocabulary(vocabulary: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Recompute vocabulary counts from newer bugs, preserving the term IDs that saved models rely on.

    New terms get IDs following the last existing one. Terms that no longer occur are kept with a count of 0.
    The previous count is returned in ``n_before``.
    """
    previous = vocabulary.select("term", "term_id", F.col("n").alias("n_before"))
    recounted = materialize(
        previous.join(count_terms(term_counts), "term", "full").fillna(
            0, ["n_before", "n", "n_bugs"]
        )
    )
    new_terms = recounted.filter(F.col("term_id").isNull()).drop("term_id")
    indexed_new_terms = number_rows(
        new_terms, [F.desc("n"), "term"], "term_id", start=vocabulary.count()
    )
    return recounted.filter(F.col("term_id").isNotNull()).unionByName(indexed_new_terms)


def top_terms(term_counts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the `limit` most frequent terms with their rank and their share of all occurrences."""
    totals = term_counts.groupBy("term").agg(F.sum("tf").alias("n"))
    most_frequent = totals.orderBy(F.desc("n"), "term").limit(limit)
    ranked = most_frequent.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("n"), "term", "n"))).alias("list")
    )
    return ranked.select(F.posexplode("list")).select(
        (F.col("pos") + 1).alias("term_rank"),
        "col.term",
        "col.n",
        (F.col("col.n") / totals.select(F.sum("n")).scalar()).alias("share"),
    )


def compare_corpora(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the absolute and relative document frequency in each corpus for every term found in either."""
    corpora = {"first": first, "second": second}
    first_terms, second_terms = (
        corpus.select(
            F.lit(side).alias("side"),
            F.explode(F.array_distinct("terms")).alias("term"),
        )
        for side, corpus in corpora.items()
    )
    counts = (
        first_terms.unionByName(second_terms)
        .groupBy("term")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"bugs_{side}")
                for side in corpora
            )
        )
    )
    return counts.withColumns(
        {
            f"share_{side}": F.try_divide(
                f"bugs_{side}", corpus.select(F.count("*")).scalar()
            )
            for side, corpus in corpora.items()
        }
    )


def estimate_vocabulary_sizes(
    corpus: DataFrame, group_col: str = "product"
) -> DataFrame:
    """Return each group's bug count, term occurrence count and HyperLogLog estimate of distinct terms."""
    exploded = corpus.filter(F.col(group_col).isNotNull()).select(
        group_col, F.posexplode_outer("terms").alias("pos", "term")
    )
    return exploded.groupBy(group_col).agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_bugs"),
        F.count("term").alias("n_occurrences"),
        F.hll_sketch_estimate(F.hll_sketch_agg("term", SKETCH_PRECISION)).alias(
            "vocab_estimate"
        ),
    )
