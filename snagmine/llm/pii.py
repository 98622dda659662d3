"""Sanitise PII and the terms that could re-identify it, using DataFrame functions only.

Masking an address is not enough if the name next to it is unique in the corpus. The disclosure risk of a term ``t``
for a protected entity ``c`` is their document-level pointwise mutual information, normalised by the entity's
information content:

    disclosure(c, t) = log(p(c, t) / (p(c) p(t))) / -log p(c)

The score is 1 for a term that only occurs with the entity. The two co-occur in any document that contains both, at any
distance. A disclosing term is sanitised throughout every document that contains the entity. Documents without PII are
never modified.

Entities that appear in the same documents have identical counts, as do such terms. They are therefore paired as groups,
keyed by a 64-bit hash of their document set. The `disclosure` module finds the relevant pairs without enumerating every
pair in a document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.functions.arrays import let, evaluate_once, collect_sorted_list
from snagmine.llm.disclosure import (
    ENTITY,
    PAIR,
    find_disclosing_pairs,
    text_bitmask,
    may_disclose,
)
from snagmine.llm.frames import (
    document_key,
    run_phase,
    repartition_if_small,
    nest_input_columns,
    restore_input_columns,
)
from snagmine.llm.pii_patterns import PATTERNS, entity_spans, may_contain_entities
from snagmine.llm.spans import matches, replace_spans
from snagmine.operators.lookup import lookup_join
from snagmine.parallel import run_in_parallel
from snagmine.scratch import materialize

ENTITY_KINDS = tuple(PATTERNS)
GENERALISED, REMOVED = "generalised", "removed"
TERM = r"[\p{L}\p{M}\p{N}]+"
# A single co-occurrence is enough evidence if the term is within this many characters of the entity, e.g. a name next
# to an address. This holds for any corpus size or duplicate count; the disclosure score filters out common words.
ADJACENT = 30
SPANS = "array<struct<start: int, end: int, kind: string, mask: string>>"


def sanitise(
    documents: DataFrame,
    *,
    generalise_at: float = 0.9,
    remove_at: float = 1.0,
    min_texts: int = 2,
    spans_column: str | None = "spans",
) -> DataFrame:
    """Sanitise ``text`` and record each replacement in `spans_column` as ``(start, end, kind, mask)``.

    Entities are replaced with a mask such as ``[EMAIL]``. A term whose disclosure score for any entity in the document
    reaches `generalise_at` is replaced with its class (``[NAME]``, ``[WORD]``, ``[NUMBER]`` or ``[CODE]``); if the
    score reaches `remove_at`, the term is removed. Any rare word co-occurs with something by chance, so the term and
    entity must either be adjacent or co-occur, at any distance, in at least `min_texts` distinct texts. Span offsets
    are code points in the original text. Spans are ordered by kind, entities first, and then by start.

    Null and empty texts pass through unchanged, with no spans. Duplicate rows count as separate documents but as one
    text, and a null id is treated like any other id. Long texts are not truncated. All rows and columns are preserved,
    except an existing column that `spans_column` overwrites. Empty input produces empty output.
    """
    if not 0 < generalise_at <= remove_at or min_texts < 1:
        raise ValueError(
            "Needs 0 < generalise_at <= remove_at, and a positive min_texts"
        )
    key = document_key()

    def find_spans() -> DataFrame:
        candidates = (
            documents.filter(may_contain_entities(F.col("text")))
            .groupBy(key, "text")
            .agg(F.count("*").alias("n"))
        )
        with_entities = candidates.withColumn(
            "entities", evaluate_once(entity_spans(F.col("text")))
        )
        pii_docs = materialize(with_entities.filter(F.size("entities") > 0))
        risky_words = _find_risky_words(
            documents, pii_docs, (generalise_at, remove_at), min_texts
        )
        masked_spans = F.transform(
            "entities",
            lambda span: _span_struct(
                span, span["kind"], _mask_label(F.upper(span["kind"]))
            ),
        )
        joined = pii_docs.join(_term_spans(risky_words, remove_at), "key", "left")
        return joined.select(
            "key",
            F.concat(masked_spans, F.coalesce("terms", _empty_spans())).alias("spans"),
        )

    doc_spans = run_phase(documents.sparkSession, find_spans)
    text, spans = F.col("row.text"), F.col("spans")
    clean_docs = nest_input_columns(
        documents.filter(~may_contain_entities(F.col("text")))
    )
    candidates = (
        nest_input_columns(documents.filter(may_contain_entities(F.col("text"))), key)
        .join(doc_spans, "key", "left")
        .drop("key")
    )
    output_columns = {
        "text": F.when(spans.isNull(), text).otherwise(
            replace_spans(text, spans, lambda span, _: span["mask"])
        ),
        spans_column: F.coalesce(spans, _empty_spans()),
    }
    return restore_input_columns(
        candidates.unionByName(clean_docs, allowMissingColumns=True), output_columns
    )


def _empty_spans() -> Column:
    return F.array().cast(SPANS)


def _mask_label(name: Column) -> Column:
    return F.concat(F.lit("["), name, F.lit("]"))


def _span_struct(place: Column, kind: Column, mask: Column) -> Column:
    return F.struct(
        place["start"].alias("start"),
        place["end"].alias("end"),
        kind.alias("kind"),
        mask.alias("mask"),
    )


def _key_set_hash() -> Column:
    """Aggregate ``key`` values into an order-independent hash. Keys must be unique within the group."""
    return F.bit_xor(F.xxhash64("key"))


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return ``(key, entity, start, end)`` and the `ENTITY` columns per mention. ``n_entity`` is a document count."""
    doc_entities = pii_docs.select(
        "key", "n", F.explode(F.array_distinct("entities.entity")).alias("entity")
    )
    entity_stats = doc_entities.groupBy("entity").agg(
        _key_set_hash().alias("entity_group"),
        F.sum("n").alias("n_entity"),
        text_bitmask("key.text_key").alias("entity_mask"),
    )
    return lookup_join(
        pii_docs.select("key", F.inline("entities")).drop("kind"),
        materialize(entity_stats),
        "entity",
    )


def _words_outside_entities(pii_docs: DataFrame) -> DataFrame:
    """Return ``(key, n, words)``, with the span and ``value`` of each word outside the entity spans."""
    blanked_text = replace_spans(
        F.col("text"), F.col("entities"), lambda _, width: F.repeat(F.lit(" "), width)
    )
    return repartition_if_small(pii_docs).select(
        "key", "n", let(blanked_text, lambda text: matches(text, TERM)).alias("words")
    )


def _candidate_terms(
    documents: DataFrame, doc_words: DataFrame, threshold: float, n_documents: int
) -> DataFrame:
    """Return ``(term, n_term, holders, term_group)`` for terms that could reach `threshold` for some entity.

    A term that mostly occurs in documents without entities cannot disclose one. This exact bound prunes common words
    before any pairs are generated.
    """
    exploded_terms = F.explode(
        F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), 0))
    ).alias("term")
    corpus_counts = (
        repartition_if_small(documents.select("text"))
        .select(exploded_terms)
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    lowercase_terms = F.array_distinct(
        F.transform("words.value", lambda word: F.lower(word))
    )
    doc_terms = doc_words.select("key", "n", F.explode(lowercase_terms).alias("term"))
    pii_doc_counts = doc_terms.groupBy("term").agg(
        F.sum("n").alias("n_nearby"), _key_set_hash().alias("holders")
    )
    is_candidate = may_disclose(
        F.col("n_nearby"), F.col("n_nearby"), threshold, n_documents
    )
    term_group = F.xxhash64("holders", "n_term").alias("term_group")
    return (
        corpus_counts.join(pii_doc_counts, "term")
        .filter(is_candidate)
        .select("term", "n_term", "holders", term_group)
    )


def _join_adjacent_mentions(words: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join words to mentions at most `ADJACENT` characters away, using a binned range join."""

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / ADJACENT), F.floor(end / ADJACENT)))

    range_start = F.col("start") - ADJACENT
    range_end = F.col("end") + ADJACENT
    binned_mentions = mentions.withColumn(
        "stretch", explode_bins(range_start, range_end)
    )
    binned_words = words.withColumn(
        "stretch", explode_bins(F.col("word.start"), F.col("word.end"))
    )
    return binned_words.join(binned_mentions, ["key", "stretch"]).filter(
        (F.col("word.end") >= range_start) & (F.col("word.start") <= range_end)
    )


def _find_disclosing_terms(
    words: DataFrame,
    mentions: DataFrame,
    n_documents: int,
    thresholds: tuple,
    min_texts: int,
) -> DataFrame:
    """Return ``(entity_group, term_group, term, disclosure)`` for pairs with enough co-occurrence evidence.

    A null ``term`` means the row applies to the whole term group.
    """
    text_key = F.col("key.text_key").alias("text")
    doc_term_groups = words.select(
        "key", "n", "term_group", "holders", "n_term"
    ).distinct()
    terms = doc_term_groups.groupBy(text_key, "term_group", "holders", "n_term").agg(
        F.sum("n").alias("n")
    )
    entities, adjacent_pairs = run_in_parallel(
        words.sparkSession,
        lambda: materialize(mentions.select(text_key, *ENTITY).distinct()),
        lambda: materialize(
            _join_adjacent_mentions(words, mentions)
            .groupBy(*ENTITY, "term_group", "term")
            .count()
        ),
    )
    pairs = find_disclosing_pairs(
        terms, entities, adjacent_pairs, n_documents, thresholds, min_texts
    )
    flagged_pairs = pairs.withColumn("is_repeated", F.col("n_texts") >= min_texts)
    joined = flagged_pairs.join(
        adjacent_pairs.withColumn("is_repeated", F.lit(False)),
        [*PAIR, "is_repeated"],
        "left",
    )
    return joined.filter(F.col("is_repeated") | F.col("term").isNotNull()).select(
        *PAIR, "term", "disclosure"
    )


def _find_risky_words(
    documents: DataFrame, pii_docs: DataFrame, thresholds: tuple, min_texts: int
) -> DataFrame:
    """Return ``(key, word, disclosure)`` for words that reach a threshold for an entity in the same document.

    ``disclosure`` is not necessarily the word's maximum score, but it reaches the same threshold as the maximum.
    """
    n_documents, mentions, doc_words = run_in_parallel(
        documents.sparkSession,
        documents.count,
        lambda: materialize(_extract_mentions(pii_docs)),
        lambda: materialize(_words_outside_entities(pii_docs)),
    )
    terms = materialize(
        _candidate_terms(documents, doc_words, thresholds[0], n_documents)
    )
    exploded_words = doc_words.select(
        "key", "n", F.explode("words").alias("word")
    ).withColumn("term", F.lower("word.value"))
    words = materialize(lookup_join(exploded_words, terms, "term"))
    disclosing_terms = materialize(
        _find_disclosing_terms(words, mentions, n_documents, thresholds, min_texts)
    )

    # Score each term once per document. Otherwise, in a list that repeats the term next to each address, every
    # occurrence would be joined to every address.
    doc_term_groups = words.select("key", "term_group").distinct()
    candidate_pairs = lookup_join(
        doc_term_groups,
        disclosing_terms,
        "term_group",
        frequencies=doc_term_groups.groupBy("term_group").count(),
    )
    matched_pairs = candidate_pairs.join(mentions, ["key", "entity_group"], "left_semi")
    max_scores = materialize(
        matched_pairs.groupBy("key", "term_group", "term").agg(
            F.max("disclosure").alias("disclosure")
        )
    )
    group_scores = max_scores.filter(F.isnull("term")).select(
        "key", "term_group", F.col("disclosure").alias("of_group")
    )
    term_scores = max_scores.filter(F.isnotnull("term")).select(
        "key", "term", F.col("disclosure").alias("of_term")
    )
    scored_words = words.join(group_scores, ["key", "term_group"], "left").join(
        term_scores, ["key", "term"], "left"
    )
    disclosure = F.greatest("of_group", "of_term")
    return scored_words.filter(disclosure.isNotNull()).select(
        "key", "word", disclosure.alias("disclosure")
    )


def _term_spans(risky_words: DataFrame, remove_at: float) -> DataFrame:
    """Return ``(key, terms)``, where ``terms`` holds the spans of the risky words, ordered by kind and then start."""
    value = F.col("word.value")
    is_removed = F.col("disclosure") >= remove_at
    term_class = (
        F.when(value.rlike(r"^\p{N}+$"), "NUMBER")
        .when(value.rlike(r"\p{N}"), "CODE")
        .when(value.rlike(r"^\p{Lu}"), "NAME")
        .otherwise("WORD")
    )
    kind = F.when(is_removed, REMOVED).otherwise(GENERALISED)
    span = _span_struct(
        F.col("word"), kind, F.when(is_removed, "").otherwise(_mask_label(term_class))
    )
    return risky_words.groupBy("key").agg(
        collect_sorted_list(span, kind).alias("terms")
    )
