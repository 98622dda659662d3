"""Tests for the corpus queries and pipeline on the smallest sample tables."""

import html
import random
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snagmine.llm import queries, queries_sql
from snagmine.llm.quality import score_quality
from snagmine.scratch import create_local_df, materialize
from snagmine.sources.tables import get_table_path
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_line_templates import reference_drop_template_lines
from tests.llm.test_pii import plain_entities
from tests.llm.test_simhash import is_within_hamming_distance, plain_fingerprint
from tests.support import assert_rows, rows, get_sample_tables_dir, write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def tables() -> str:
    return get_sample_tables_dir("sf0.001")


def column(tables: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(get_table_path(tables, table_name))
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return column(tables, "documents", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, tables, texts):
    expected = [
        (doc_id, f"{plain_fingerprint(text) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]
    assert_rows(queries.simhash_groups(spark, tables).drop("component_id"), expected)


def test_token_digests_match_library_tokenizer(spark, tables, texts, library_tokenizer):
    token_ids = {
        doc_id: library_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (i, len(token_ids[i]), digest(",".join(map(str, token_ids[i]))), digest(text))
        for i, text in texts.items()
    ]
    assert_rows(queries.bpe_round_trip(spark, tables), expected)


def test_language_detection_is_accurate_on_held_out_documents(spark, tables):
    languages = column(tables, "documents", "lang")
    predictions = {
        doc_id: lang
        for doc_id, is_held_out, lang, *_ in rows(
            queries.document_languages(spark, tables)
        )
        if is_held_out
    }
    assert predictions.keys() == {
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([lang == languages[doc_id] for doc_id, lang in predictions.items()])
        > 0.95
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.exact_neighbours, queries_sql.MAX_INNER_PRODUCT_SQL, id="neighbours"
        ),
        pytest.param(
            queries.contaminated_documents,
            queries_sql.BENCHMARK_OVERLAP_SQL,
            id="contamination",
        ),
    ],
)
def test_query_matches_reference_sql(spark, tables, query, statement):
    with duckdb.connect() as connection:
        for name in ("embeddings", "documents", "benchmark"):
            connection.read_parquet(get_table_path(tables, name)).create_view(name)
        expected = connection.sql(statement).fetchall()
    assert_rows(query(spark, tables), expected)


def test_approximate_neighbours_have_high_recall(spark, tables):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(column(tables, "embeddings", "embedding").items())
        ]
    )
    inner_products = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-inner_products[query_id])[:20]
    }
    actual = set(
        rows(queries.approximate_neighbours(spark, tables).select("query_id", "vec_id"))
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_personal_data_lists_base_entities_first(spark, tables, texts):
    actual = rows(queries.personal_data(spark, tables))
    assert len(actual) == len(texts)
    for doc_id, *counts, base_digest, spans, _ in actual:
        base_spans = ",".join(
            f"{entity_type}:{start}:{end}"
            for start, end, entity_type in plain_entities(texts[doc_id])
        )
        assert counts == [
            base_spans.count(entity_type)
            for entity_type in ("email", "ip", "card", "phone")
        ]
        assert base_digest == digest(base_spans) and spans.startswith(base_spans)


def test_boilerplate_removal_matches_reference(spark, tables, texts):
    cleaned_df = queries.texts_without_boilerplate(spark, tables)
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        zip(texts, reference_drop_template_lines(list(texts.values()))),
    )


def test_quality_predictions_match_labels(spark, tables):
    predictions = dict(
        rows(queries.document_quality(spark, tables).select("doc_id", "keep"))
    )
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in column(tables, "labels", "quality").items()
            ]
        )
        > 0.97
    )


def test_quality_predictions_match_held_out_labels(spark):
    larger_tables_dir = get_sample_tables_dir("sf0.01")
    docs_df, labels_df = (
        queries.read_corpus_table(spark, larger_tables_dir, name)
        for name in ("documents", "labels")
    )
    scores_df = score_quality(
        docs_df,
        labels_df.filter("doc_id % 2 = 0"),
        host=F.col("source"),
        path=F.col("lang"),
    )
    predictions = dict(rows(scores_df.select("doc_id", "keep")))
    held_out = rows(labels_df.filter("doc_id % 2 = 1").select("doc_id", "quality"))
    for label, min_recall in ((1, 0.97), (0, 0.85)):
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id, true_label in held_out
                    if true_label == label
                ]
            )
            > min_recall
        )


def test_page_texts_match_article_blocks(spark, tables):
    html_by_page = column(tables, "pages", "html")
    actual = rows(queries.page_texts(spark, tables))
    assert len(actual) == len(html_by_page)
    for page_id, _, text, n_chars in actual:
        article = re.search(
            "<article>(.*)</article>", html_by_page[page_id], re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert (text, n_chars) == ("\n\n".join(filter(None, blocks)), len(text))


def test_pipeline_applies_every_stage(
    spark, tables, texts, library_tokenizer, tmp_path
):
    chunks_df = corpus_pipeline.run(spark, tables, str(tmp_path))
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == pq.read_schema(get_table_path(tables, "documents")).names
        for table in stage_outputs
    )
    filtered, cleaned, deduped, redacted = (
        dict(rows(table.select(["doc_id", "text"]))) for table in stage_outputs
    )

    assert (
        0.75 * len(texts) < len(filtered) < len(texts)
        and filtered.items() <= texts.items()
    )
    assert cleaned.keys() == filtered.keys() and cleaned != filtered
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in deduped.items()}
    assert deduped.items() < cleaned.items()
    assert not any(
        is_within_hamming_distance(fingerprints[a], fingerprints[b])
        for a in fingerprints
        for b in fingerprints
        if a < b
    )
    assert (
        {i for i in deduped if redacted[i] != deduped[i]}
        == {i for i in deduped if plain_entities(deduped[i])}
        != set()
    )
    assert not any(map(plain_entities, redacted.values()))

    token_ids = {
        i: [*library_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for i, text in redacted.items()
    }
    assert_rows(
        chunks_df.groupBy("doc_id").sum("length"),
        [(doc_id, len(doc_tokens)) for doc_id, doc_tokens in token_ids.items()],
    )
    for doc_id, start, length, checksum, *_ in rows(chunks_df):
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tables, name, stage
):
    input_rows = [
        (None, None, None, None, None),
        (-1, "", "en", None, 0),
        *[(-2, "Said the hen.", None, "src", None)] * 2,
    ]
    docs_df = materialize(
        with_conflicting_columns(create_local_df(spark, input_rows, DOCUMENTS_SCHEMA))
    )
    result_df = materialize(stage(spark, docs_df, tables))
    assert name == "packing" or result_df.columns == docs_df.columns
    assert result_df.count() == (2 if name in ("quality", "near_dedup") else 4)


def test_each_stage_processes_long_text_without_truncation(
    spark, tables, texts, library_tokenizer
):
    labels = column(tables, "labels", "quality")
    words = [
        word
        for i, text in texts.items()
        if labels.get(i)
        for word in text.split()
        if word.rstrip(".,").isalpha()
    ]
    body = "\n".join(
        " ".join(random.Random(line).choices(words, k=60)) for line in range(2500)
    )
    footer = "\nShare this page with your friends"
    contact = "\nthe and of someone@mail.example"
    input_rows = [
        (doc_id, text + footer, "en", "src", 0) for doc_id, text in texts.items()
    ]
    input_rows += [
        (10**6, body + contact + footer, "en", "src", 0),
        (10**6 + 1, body + contact + footer, "en", "src", 0),
    ]

    docs_df = materialize(create_local_df(spark, input_rows, DOCUMENTS_SCHEMA))
    expected_suffixes = [
        [contact + footer] * 2,
        [contact] * 2,
        [contact],
        ["\nthe and of [EMAIL]"],
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_suffixes):
        docs_df = materialize(stage(spark, docs_df, tables))
        assert [
            text.removeprefix(body)
            for _, text, *_ in rows(docs_df.filter("doc_id >= 1000000"))
        ] == expected
    chunks = rows(
        corpus_pipeline.pack_sequences(spark, docs_df, tables)
        .filter("doc_id >= 1000000")
        .select("start", "ids")
    )
    token_ids = library_tokenizer.encode(
        body + expected_suffixes[-1][0], add_special_tokens=False
    ).ids
    assert (
        b"".join(chunk for _, chunk in chunks)
        == np.array([*token_ids, 1], "<u4").tobytes()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_parquet(get_table_path(str(tmp_path), "documents"), [], DOCUMENTS_SCHEMA)
    write_parquet(
        get_table_path(str(tmp_path), "labels"),
        [],
        "doc_id bigint, quality int, toxic int",
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
