"""Frequent itemset mining on the terms of resolved bugs."""

from pyspark.sql import DataFrame, SparkSession

from snagmine.operators import patterns
from snagmine.operators.patterns import MIN_SUPPORT
from snagmine.plans.inputs import Tracker


def frequent_itemsets(
    spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return all term itemsets that meet ``min_support`` (by default, 25% of resolved bugs)."""
    return patterns.frequent_itemsets(
        Tracker.from_tables(spark, tables_dir).stored_corpus(), min_support
    )


def frequent_terms(
    spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return the terms that belong to any frequent itemset."""
    return patterns.frequent_terms(
        Tracker.from_tables(spark, tables_dir).stored_corpus(), min_support
    )


def frequent_term_occurrences(
    spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return each resolved bug with only its frequent terms."""
    corpus_df = Tracker.from_tables(spark, tables_dir).stored_corpus()
    return patterns.keep_frequent_terms(
        corpus_df, patterns.frequent_terms(corpus_df, min_support)
    ).drop("terms")


def product_itemsets(
    spark: SparkSession,
    tables_dir: str,
    max_items: int = 3,
    min_support: float = MIN_SUPPORT,
    min_bugs: int = 5,
) -> DataFrame:
    """Mine frequent itemsets per product, to find patterns that the corpus-wide search misses."""
    corpus_df = Tracker.from_tables(spark, tables_dir).stored_corpus("product")
    return patterns.grouped_itemsets(
        corpus_df, max_items=max_items, min_support=min_support, min_bugs=min_bugs
    )
