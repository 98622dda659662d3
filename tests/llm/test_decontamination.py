"""Tests for phrase-index decontamination against a brute-force scan. All texts are synthetic."""

import random
import re
from unittest.mock import patch

import pytest

from snagmine import scratch
from snagmine.llm.decontamination import find_leaks, measure_contamination
from snagmine.llm.phrase_index import PhraseIndex, build_phrase_index
from snagmine.scratch import create_local_df
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    assert_scalable_plan,
    get_physical_plan,
    rows,
    temporary_settings,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_leaks(
    texts: list[str], items: list[str], window_words: int, slop: int
) -> list[tuple]:
    leaks = []
    for doc_id, words in enumerate(map(str.split, texts)):
        for item_id, item in enumerate(map(str.split, items)):
            for item_start in range(max(len(item) - window_words + 1, bool(item))):
                window = item[item_start : item_start + window_words]
                for start in (
                    pos for pos, word in enumerate(words) if word == window[0]
                ):
                    lookahead = enumerate(
                        words[start : start + len(window) + slop], start + 1
                    )
                    ends = [
                        next((end for end, word in lookahead if word == target), None)
                        for target in window
                    ]
                    if all(ends):
                        leaks.append(
                            (
                                doc_id,
                                start,
                                ends[-1],
                                item_id,
                                item_start,
                                ends[-1] - start - len(window),
                            )
                        )
    return leaks


@pytest.mark.parametrize(
    "window_words, slop, options", [(4, 0, {}), (5, 2, LARGE_DATA_SETTINGS)]
)
def test_leaks_and_metrics_match_brute_force_scan(spark, window_words, slop, options):
    rng = random.Random(20)

    def random_text(word_limit: int) -> str:
        return " ".join(
            rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randrange(word_limit))
        )

    texts = [random_text(40) for _ in range(60)]
    items = [*(random_text(10) for _ in range(25)), "e", "a a a a a", "a unknown b"]
    leaks = reference_leaks(texts, items, window_words, slop)
    assert {leak[-1] for leak in leaks} == set(range(slop + 1))

    def expected_metrics(doc_id: int) -> tuple:
        doc_leaks = [leak for leak in leaks if leak[0] == doc_id]
        exact_leaks = [leak for leak in doc_leaks if leak[-1] == 0]
        hit, near = (
            {pos for _, start, end, *_ in subset for pos in range(start, end)}
            for subset in (exact_leaks, doc_leaks)
        )
        return (
            doc_id,
            len(texts[doc_id].split()),
            len(hit),
            len(near - hit),
            sorted({leak[3] for leak in exact_leaks}),
        )

    with temporary_settings(spark, options):
        index = build_phrase_index(documents(spark, texts))
        benchmark_df = create_local_df(spark, enumerate(items), BENCHMARK_SCHEMA)
        assert_rows(
            find_leaks(index, benchmark_df, window_words=window_words, slop=slop), leaks
        )
        metrics_df = measure_contamination(
            index, benchmark_df, window_words=window_words, slop=slop
        )
        assert_rows(metrics_df, map(expected_metrics, range(len(texts))))


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    long_text = f"{prose(random.Random(21), 200_000)} Été_2 x"
    input_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "ÉTé 2,X"),
        (4, "été 2 x"),
        (6, long_text),
    ]
    input_rows += [(5, "Été 2 x only")] * 2
    items = [
        (7, "Été-2 X"),
        (7, "Été 2 x"),
        (8, "Été 2 x"),
        (None, "only"),
        (9, None),
        (10, " - "),
    ]
    index = build_phrase_index(with_conflicting_columns(documents(spark, input_rows)))
    metrics_df = measure_contamination(
        index, with_conflicting_columns(create_local_df(spark, items, BENCHMARK_SCHEMA))
    )
    clean_rows = [
        (1, 0, 0, 0, []),
        (2, 0, 0, 0, []),
        (3, 0, 0, 0, []),
        (4, 3, 0, 0, []),
    ]
    assert_rows(
        metrics_df,
        [
            *clean_rows,
            (None, 3, 3, 0, [7, 8]),
            *[(5, 4, 4, 0, [7, 8])] * 2,
            (6, 200_003, 3, 0, [7, 8]),
        ],
    )


def test_avoids_join_explosion_on_common_words_and_uses_no_python_udfs(spark, tmp_path):
    texts = ["the of " * 500 + f"rare{doc_id} the of" for doc_id in range(50)]
    items = [(item_id, f"of the of rare{item_id} the") for item_id in range(45, 1000)]
    with patch.object(scratch, "_written", wraps=scratch._written) as write_spy:
        build_phrase_index(documents(spark, texts)).entries.write.parquet(
            f"{tmp_path}/index"
        )
        index = PhraseIndex(spark.read.parquet(f"{tmp_path}/index"))
        metrics_df = measure_contamination(
            index, create_local_df(spark, items, BENCHMARK_SCHEMA), slop=0
        )
    assert rows(metrics_df.where("n_hit > 0")) == [
        (doc_id, 1003, 5, 0, [doc_id]) for doc_id in range(45, 50)
    ]
    assert not any(
        re.search("Python|Pandas|Arrow", get_physical_plan(call.args[0]))
        for call in write_spy.call_args_list
    )
    assert_scalable_plan(metrics_df)


def test_handles_empty_corpus_or_benchmark(spark):
    empty_df, single_item_df = (
        create_local_df(spark, items, BENCHMARK_SCHEMA) for items in ([], [(1, "word")])
    )
    assert (
        rows(
            measure_contamination(
                build_phrase_index(documents(spark, [])), single_item_df
            )
        )
        == []
    )
    assert rows(
        measure_contamination(build_phrase_index(documents(spark, ["word"])), empty_df)
    ) == [(0, 1, 0, 0, [])]
