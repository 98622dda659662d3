"""Extract technical terms from text.

A corpus has one row per document and a ``terms`` column with the tokens left after removing dictionary words
and noise, preserving order and duplicates. Other columns are passed through, so that later steps need not join
back to the bugs. Term counts are the bag-of-words form: one row per document and distinct term.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.functions import text
from snagmine.functions.arrays import collect_sorted_list, term_counts
from snagmine.operators.history import attach_attributes, resolved_reports
from snagmine.operators.lookup import lookup_join
from snagmine.schemas import TEXT_ATTRIBUTES
from snagmine.scratch import materialize


def _explode_terms(
    documents: DataFrame, keys: Sequence[str], terms: Column
) -> DataFrame:
    """Explode each document into a header row with a null term, followed by one row per term.

    The header preserves the document when all its terms are filtered out. Only the header holds the non-key
    columns, so a long text is not copied once per term.
    """
    headers = (F.array(name).alias(name) for name in documents.drop(*keys).columns)
    entries = F.arrays_zip(*headers, F.array_prepend(terms, None).alias("term"))
    return documents.select(*keys, F.posexplode(entries)).select(*keys, "pos", "col.*")


def _collect_terms(
    term_rows: DataFrame,
    documents: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Reverse `_explode_terms`, collecting each document's non-null values into the array `output_col`."""
    # Avoid `first`, which copies its buffered value for every subsequent row.
    passthrough_cols = (
        F.get(F.collect_list(name), 0).alias(name)
        for name in documents.drop(*keys, output_col).columns
    )
    return term_rows.groupBy(*keys).agg(
        *passthrough_cols, collect_sorted_list(value, F.col("pos")).alias(output_col)
    )


def _filter_technical_terms(
    term_rows: DataFrame, dictionary: DataFrame, noise_kinds: Sequence[str]
) -> DataFrame:
    term = F.col("term")
    tokens = term_rows.filter(
        term.isNull() | (text.is_token(term) & ~text.is_noise(term, noise_kinds))
    )
    return lookup_join(tokens, dictionary.select("term"), "term", "left_anti")


def clean_texts(
    documents: DataFrame,
    text_col: Column,
    dictionary: DataFrame,
    keys: Sequence[str] = ("id",),
    noise_kinds: Sequence[str] = text.NOISE_KINDS,
) -> DataFrame:
    """Add ``terms``: the tokens of `text_col`, excluding dictionary words and tokens matching `noise_kinds`.

    `keys` must uniquely identify a row. Dictionary entries are compared exactly, so capitalised ones never match.
    """
    term_rows = _filter_technical_terms(
        _explode_terms(documents, keys, text.split_and_trim(text_col)),
        dictionary,
        noise_kinds,
    )
    return _collect_terms(term_rows, documents, keys, F.col("term"), "terms")


def resolved_texts(
    reports: DataFrame, history: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return ``id``, the initial values of `attributes` and ``raw_text`` for each resolved bug."""
    required_attributes = list(dict.fromkeys([*TEXT_ATTRIBUTES, *attributes]))
    bugs = attach_attributes(
        resolved_reports(reports).select("id"), history, required_attributes
    )
    raw_text = text.bug_text(F.col("short_desc"), F.col("resolution"))
    return bugs.select("id", *attributes, raw_text.alias("raw_text"))


def build_corpus(
    reports: DataFrame,
    history: DataFrame,
    dictionary: DataFrame,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Build the corpus of resolved bugs: ``id``, the initial values of `attributes`, and ``terms``."""
    texts = resolved_texts(reports, history, attributes)
    return clean_texts(texts, F.col("raw_text"), dictionary).drop("raw_text")


def build_term_counts(corpus: DataFrame, *columns: str) -> DataFrame:
    """Return `columns`, ``term`` and its count ``tf`` for each distinct term of each document, without a shuffle."""
    return corpus.select(*columns, F.inline(term_counts(F.col("terms"))))


def build_resolved_term_counts(
    reports: DataFrame, history: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return ``(id, term, tf)`` for resolved bugs. Avoids building term arrays when order does not matter."""
    raw_term = F.explode(text.split_and_trim(F.col("raw_text"))).alias("term")
    term_rows = _filter_technical_terms(
        resolved_texts(reports, history).select("id", raw_term),
        dictionary,
        text.NOISE_KINDS,
    )
    return term_rows.groupBy("id", "term").agg(F.count("*").alias("tf"))


def description_corpus(
    reports: DataFrame, history: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Build ``(id, terms)`` from the initial description, the only text available for an unresolved bug."""
    bugs = attach_attributes(reports.select("id"), history, ["short_desc"])
    return clean_texts(bugs, F.col("short_desc"), dictionary).select("id", "terms")


def drop_stop_words(corpus: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words from ``terms`` and add the count ``n_removed``."""
    with_size = corpus.withColumn("n_before", F.size("terms"))
    term_rows = lookup_join(
        _explode_terms(with_size, ["id"], F.col("terms")),
        stop_words.select("term"),
        "term",
        "left_anti",
    )
    filtered = _collect_terms(term_rows, with_size, ["id"], F.col("term"), "terms")
    return filtered.withColumn("n_removed", F.col("n_before") - F.size("terms")).drop(
        "n_before"
    )


def map_terms(
    corpus: DataFrame, input_col: str, mapping: DataFrame, output_col: str
) -> DataFrame:
    """Add the array `output_col` by looking up each element of the array `input_col` in `mapping`.

    `mapping` has two columns: a unique key and its value. Unmatched elements are dropped.
    """
    mapped = lookup_join(
        _explode_terms(corpus, ["id"], F.col(input_col)),
        mapping.toDF("term", "translation"),
        "term",
        "left",
    )
    return _collect_terms(mapped, corpus, ["id"], F.col("translation"), output_col)


def keep_terms(
    corpus: DataFrame, allowed_terms: DataFrame, output_col: str
) -> DataFrame:
    """Add the array `output_col` with ``terms`` filtered to `allowed_terms`, which may contain duplicates."""
    distinct_terms = allowed_terms.select("term").distinct()
    return map_terms(
        corpus,
        "terms",
        distinct_terms.select("term", F.col("term").alias("same")),
        output_col,
    )


def tokenize_texts(texts: DataFrame) -> DataFrame:
    """Return ``(id, pos, token)`` for every token of ``raw_text``, before any filtering."""
    return texts.select(
        "id", F.posexplode(text.tokenize(F.col("raw_text"))).alias("pos", "token")
    )


def noise_tokens(tokens: DataFrame) -> DataFrame:
    """Return each distinct noise token with its kind and number of occurrences."""
    counts = (
        tokens.filter(text.is_noise(F.col("token")))
        .groupBy("token")
        .agg(F.count("*").alias("n"))
    )
    return counts.select("token", text.noise_kind(F.col("token")).alias("kind"), "n")


def compute_cleaning_stats(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count tokens, distinct tokens and bugs for each cleaning rule and for the tokens that are kept."""
    dictionary_words = dictionary.select(
        F.col("term").alias("token"), F.lit("dictionary").alias("rule")
    ).distinct()
    per_bug = lookup_join(
        tokens.groupBy("id", "token").count(), dictionary_words, "token", "left"
    )
    outcome = F.coalesce("rule", text.noise_kind(F.col("token")), F.lit("kept"))
    stats = materialize(
        per_bug.groupBy(outcome.alias("outcome")).agg(
            F.sum("count").alias("n_tokens"),
            F.count_distinct("token").alias("n_distinct"),
            F.count_distinct("id").alias("n_bugs"),
        )
    )
    return stats.withColumn(
        "share", F.col("n_tokens") / stats.select(F.sum("n_tokens")).scalar()
    )


def count_word_list_matches(
    tokens: DataFrame, dictionary: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count the tokens that each distinct dictionary entry and stop word would remove."""
    entries = (
        dictionary.select(F.lit("dictionary").alias("list_name"), "term")
        .unionByName(stop_words.select(F.lit("stop").alias("list_name"), "term"))
        .distinct()
    )
    hits = tokens.groupBy(F.col("token").alias("term")).agg(
        F.count("*").alias("n_hits")
    )
    return (
        entries.join(hits, "term", "left")
        .fillna({"n_hits": 0})
        .select("list_name", "term", "n_hits")
    )
