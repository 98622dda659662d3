"""Vocabulary queries on resolved bugs: term counts, indices, weights, vectors and feature hashing."""

from pyspark.sql import DataFrame, SparkSession

from snagmine.operators import hashing, weights
from snagmine.operators import vocabulary as vocabularies
from snagmine.operators.corpus import build_term_counts
from snagmine.parallel import run_in_parallel
from snagmine.plans.ingest import build_corpus_from_records
from snagmine.plans.inputs import Tracker
from snagmine.plans.refresh import TrackerStore
from snagmine.schemas import TEXT_ATTRIBUTES
from snagmine.scratch import materialize, new_run_dir
from snagmine.sources.exports import validate_exports
from snagmine.sources.tables import read_table, write_output


def top_technical_terms(
    spark: SparkSession, tables_dir: str, limit: int = 100
) -> DataFrame:
    """Return the most frequent technical terms in resolved bugs."""
    return vocabularies.top_terms(Tracker.from_tables(spark, tables_dir).bags(), limit)


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every technical term with its counts and a dense index assigned by descending frequency."""
    return vocabularies.build_vocabulary(Tracker.from_tables(spark, tables_dir).bags())


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the terms of each resolved bug as vocabulary indices."""
    corpus_df = Tracker.from_tables(spark, tables_dir).stored_corpus()
    vocab_df = vocabularies.build_vocabulary(build_term_counts(corpus_df))
    return vocabularies.encode_terms(corpus_df, vocab_df).select("id", "term_ids")


def refresh_vocabulary(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the dump and return the updated vocabulary, preserving the indices that saved models depend on."""
    tracker = Tracker.from_tables(spark, tables_dir)
    store = TrackerStore(spark, output_dir or new_run_dir(spark, "tracker")).seed(
        tracker
    )
    return store.apply_dump(
        read_table(spark, tables_dir, "dump_lines"), tracker.dictionary
    )


def term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight each resolved bug's terms by frequency, length and source field."""
    return weights.term_weights(
        Tracker.from_tables(spark, tables_dir).corpus(*TEXT_ATTRIBUTES)
    )


def bug_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a sparse vector of term weights for each resolved bug."""
    corpus_df = Tracker.from_tables(spark, tables_dir).stored_corpus(*TEXT_ATTRIBUTES)
    return weights.bug_vectors(
        corpus_df, vocabularies.build_vocabulary(build_term_counts(corpus_df))
    )


def decode_terms(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bug vectors and vocabulary, then decode each vector into terms ordered by descending weight."""
    run_dir = output_dir or new_run_dir(spark, "vectors")
    corpus_df = Tracker.from_tables(spark, tables_dir).stored_corpus(*TEXT_ATTRIBUTES)
    vocab_df = write_output(
        vocabularies.build_vocabulary(build_term_counts(corpus_df)),
        run_dir,
        "vocabulary",
    )
    return vocabularies.decode_vectors(
        write_output(weights.bug_vectors(corpus_df, vocab_df), run_dir, "vectors"),
        vocab_df,
    )


def top_terms_by_product(
    spark: SparkSession, tables_dir: str, limit: int = 10
) -> DataFrame:
    """Return the highest-weighted technical terms for each product."""
    corpus_df = Tracker.from_tables(spark, tables_dir).corpus(
        "product", *TEXT_ATTRIBUTES
    )
    return weights.top_weighted_terms(corpus_df, "product", limit)


def approx_vocabulary_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each product's vocabulary size, to size per-product models before fitting them."""
    return vocabularies.estimate_vocabulary_sizes(
        Tracker.from_tables(spark, tables_dir).corpus("product")
    )


def compare_tracker_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each term's document frequency between this tracker and the one exported to ``export_files``."""
    tracker = Tracker.from_tables(spark, tables_dir)
    export_df = build_corpus_from_records(
        validate_exports(read_table(spark, tables_dir, "export_files")),
        tracker.dictionary,
    )
    return vocabularies.compare_corpora(
        *run_in_parallel(spark, tracker.stored_corpus, lambda: materialize(export_df))
    )


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count hashed term ids for each resolved bug. Feature hashing needs no shared vocabulary."""
    return hashing.hash_terms(Tracker.from_tables(spark, tables_dir).bags())


def hash_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report hash collisions between distinct terms."""
    return hashing.hash_collisions(
        Tracker.from_tables(spark, tables_dir).stored_corpus()
    )
