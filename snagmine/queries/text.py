"""Queries for each text cleaning stage and the tokens removed by each cleaning rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.functions.text import normalize
from snagmine.operators import corpus
from snagmine.plans.inputs import Tracker
from snagmine.sources.tables import read_table


def bug_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each resolved bug's description and resolution as raw and normalized text."""
    tracker = Tracker.from_tables(spark, tables_dir)
    texts_df = corpus.resolved_texts(tracker.reports, tracker.history)
    return texts_df.withColumn("normal_text", normalize(F.col("raw_text")))


def bug_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each resolved bug's trimmed tokens in text order, before filtering."""
    return corpus.tokenize_texts(bug_text(spark, tables_dir))


def noise_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the tokens filtered out as noise, with their kind and count."""
    return corpus.noise_tokens(bug_tokens(spark, tables_dir))


def bug_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the technical terms of each resolved bug. All models use this corpus."""
    return Tracker.from_tables(spark, tables_dir).corpus()


def corpus_without_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the corpus after optional stop word removal, with the number of terms removed per bug."""
    return corpus.drop_stop_words(
        bug_corpus(spark, tables_dir), read_table(spark, tables_dir, "stop_words")
    )


def cleaning_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens removed by each cleaning rule and the tokens retained."""
    return corpus.compute_cleaning_stats(
        bug_tokens(spark, tables_dir), read_table(spark, tables_dir, "dictionary_words")
    )
