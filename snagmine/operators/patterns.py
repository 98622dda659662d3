"""Frequent term and itemset mining over the bug corpus."""

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmine.functions.arrays import let
from snagmine.operators.corpus import keep_terms
from snagmine.operators.lookup import fits_broadcast, lookup_join
from snagmine.scratch import materialize

MIN_SUPPORT = 0.25


def _explode_distinct_terms(corpus: DataFrame, *columns: str) -> DataFrame:
    return corpus.select(*columns, F.explode(F.array_distinct("terms")).alias("term"))


def frequent_terms(corpus: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Return ``(term, n_bugs, support)`` for every term that belongs to a frequent itemset.

    Every item of a frequent itemset is itself frequent (the Apriori property), so no itemset mining is needed.
    """
    counts = (
        _explode_distinct_terms(corpus)
        .groupBy("term")
        .agg(F.count("*").alias("n_bugs"))
    )
    return (
        counts.withColumn("n_docs", corpus.select(F.count("*")).scalar())
        .filter(F.col("n_bugs") >= F.ceil(F.col("n_docs") * min_support))
        .select("term", "n_bugs", (F.col("n_bugs") / F.col("n_docs")).alias("support"))
    )


def keep_frequent_terms(corpus: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add ``kept_terms``, the occurrences of frequent terms, and their count ``n_frequent``.

    At most (mean bug length / minimum support) terms can be frequent, regardless of corpus size. They are sent to
    the tasks as a single array to avoid shuffling the corpus, unless a very low support yields too many to broadcast.
    """
    frequent = (
        frequent if fits_broadcast(frequent) else materialize(frequent.select("term"))
    )
    if not fits_broadcast(frequent):
        return keep_terms(corpus, frequent, "kept_terms").withColumn(
            "n_frequent", F.size("kept_terms")
        )
    df = corpus.withColumn(
        "_frequent", frequent.select(F.collect_list("term")).scalar()
    )
    kept_terms = let(
        F.array_intersect("terms", "_frequent"),
        lambda matched_terms: F.filter(
            "terms", lambda term: F.array_contains(matched_terms, term)
        ),
    )
    return (
        df.withColumn("kept_terms", kept_terms)
        .withColumn("n_frequent", F.size("kept_terms"))
        .drop("_frequent")
    )


def frequent_itemsets(corpus: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Return ``(itemset, n_items, freq)`` for every set of terms with a support of at least `min_support`."""
    # Prune infrequent terms first so FP-growth does not count the whole vocabulary row by row.
    pruned = keep_frequent_terms(corpus, frequent_terms(corpus, min_support))
    baskets = materialize(pruned.select(F.array_distinct("kept_terms").alias("items")))
    return (
        FPGrowth(minSupport=min_support)
        .fit(baskets)
        .freqItemsets.select(
            F.array_join(F.sort_array("items"), " ").alias("itemset"),
            F.size("items").alias("n_items"),
            "freq",
        )
    )


def grouped_itemsets(
    corpus: DataFrame,
    group: str = "product",
    *,
    max_items: int = 3,
    min_support: float = MIN_SUPPORT,
    min_bugs: int = 5,
) -> DataFrame:
    """Return ``(group, itemset, freq, n_bugs)`` for the itemsets that are frequent within their group.

    All groups are mined together, one itemset size at a time. Each bug is first pruned to its group's frequent
    terms, and identical baskets are aggregated into one weighted row. Only frequent itemsets are extended.
    No step requires a whole group to fit in a single task.
    """
    bugs = corpus.filter(F.col(group).isNotNull())
    group_sizes = materialize(bugs.groupBy(group).agg(F.count("*").alias("n_bugs")))

    def find_frequent(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy(group, "itemset").agg(F.sum("count").alias("freq"))
        with_group_size = lookup_join(
            counts.filter(F.col("freq") >= min_bugs), group_sizes, group
        )
        return materialize(
            with_group_size.filter(
                F.col("freq") >= F.ceil(F.col("n_bugs") * min_support)
            )
        )

    def prune_candidates(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
        return lookup_join(
            candidates,
            frequent.select(group, "itemset"),
            [group, "itemset"],
            "left_semi",
        )

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        return itemsets.select("*", F.posexplode("later_terms")).select(
            group,
            F.concat_ws(" ", "itemset", "col").alias("itemset"),
            F.slice("later_terms", F.col("pos") + 2, F.size("later_terms")).alias(
                "later_terms"
            ),
            "count",
        )

    items = (
        _explode_distinct_terms(bugs, "id", group)
        .withColumnRenamed("term", "itemset")
        .withColumn("count", F.lit(1))
    )
    levels = [find_frequent(items)]
    baskets = (
        prune_candidates(items, levels[0])
        .groupBy("id", group)
        .agg(F.sort_array(F.collect_list("itemset")).alias("later_terms"))
        .groupBy(group, "later_terms")
        .count()
    )
    candidates = extend_itemsets(
        materialize(baskets).withColumn("itemset", F.lit(None).cast("string"))
    )
    while len(levels) < max_items:
        candidates = extend_itemsets(prune_candidates(candidates, levels[-1]))
        levels.append(find_frequent(candidates))
    return reduce(DataFrame.unionByName, levels)
