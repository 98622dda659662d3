"""Test frequent phrase mining against brute-force enumeration of all n-grams."""

import random
from collections import Counter
from unittest.mock import patch

import pytest

from snagmine.operators import phrases
from snagmine.queries.similarity import discover_templates
from snagmine.scratch import create_local_df
from snagmine.sources.tables import read_output
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    rows,
    temporary_settings,
    write_tables,
)

CORPUS_SCHEMA = "id bigint, terms array<string>"


def reference_closed_phrases(
    docs: list[list[str]], min_terms: int, min_bugs: int
) -> list[tuple]:
    counts = Counter()
    for terms in docs:
        counts.update(
            {
                tuple(terms[start:end])
                for end in range(len(terms) + 1)
                for start in range(end)
            }
        )
    non_closed = {
        subphrase
        for phrase, n in counts.items()
        for subphrase in (phrase[1:], phrase[:-1])
        if counts[subphrase] == n
    }
    return [
        (p, n)
        for p, n in counts.items()
        if len(p) >= min_terms and n >= min_bugs and p not in non_closed
    ]


@pytest.mark.parametrize(
    "min_terms, min_bugs, options", [(3, 5, {}), (1, 1, LARGE_DATA_SETTINGS)]
)
def test_closed_phrases_match_reference(spark, min_terms, min_bugs, options):
    rng = random.Random(27)
    trace = [f"frame{number}" for number in range(150)]

    def sample_terms() -> list[str]:
        trace_slice = trace[
            rng.choice([0, 0, 1, 40]) : rng.choice([9, 10, 11, 66, 67, 100, 150])
        ]
        parts = [
            rng.choices("abc", k=rng.randrange(8)),
            trace_slice,
            ["ping", "pong"] * rng.randrange(45),
        ]
        return [term for part in rng.sample(parts, rng.randrange(4)) for term in part]

    docs = [sample_terms() for _ in range(70)] + [["same", "text", "again", "here"]] * 5
    with temporary_settings(spark, options):
        phrases_df = phrases.closed_phrases(
            create_local_df(spark, enumerate(docs), CORPUS_SCHEMA), min_terms, min_bugs
        )
        assert_rows(phrases_df, reference_closed_phrases(docs, min_terms, min_bugs))


def test_intermediate_rows_are_bounded_for_long_and_recursive_traces(spark):
    trace = [f"frame{number}" for number in range(3000)]
    recursive_trace = ["ping", "pong"] * 750
    docs = [
        [f"before{bug_id}", *frames, f"after{bug_id}"]
        for frames in (trace, recursive_trace)
        for bug_id in range(5)
    ]
    with patch.object(
        phrases, "_count_in_contexts", wraps=phrases._count_in_contexts
    ) as count_spy:
        assert_rows(
            phrases.closed_phrases(
                create_local_df(spark, enumerate(docs), CORPUS_SCHEMA)
            ),
            [(trace, 5), (recursive_trace, 5)],
        )
    assert count_spy.call_count <= 4
    assert sum(call.args[0].count() for call in count_spy.call_args_list) < 40 * sum(
        map(len, docs)
    )


def test_template_must_contain_entire_phrase_in_order(spark):
    phrase_counts = [(list(terms), 5) for terms in ("abc", "abcd", "bcde")]
    phrases_df = create_local_df(
        spark, phrase_counts, "terms array<string>, n_bugs int"
    )
    templates_df = create_local_df(
        spark,
        [(9, list("abcd")), (4, list("abcxabcd")), (2, list("xabc")), (1, [])],
        CORPUS_SCHEMA,
    )
    result_df = phrases.with_containing_template(
        phrases_df, templates_df.withColumnRenamed("id", "template_id")
    )
    assert rows(result_df) == [
        ("a b c", 3, 5, 2),
        ("a b c d", 4, 5, 4),
        ("b c d e", 4, 5, None),
    ]


def test_unmatched_phrases_are_written_as_template_proposals(spark, tmp_path):
    descriptions = (
        ["NPE in the lsp parser"] * 5 + ["gfx jit oom"] * 6 + ["ssl dns ipc"] * 4
    )
    tables_dir = write_tables(
        tmp_path,
        bug_reports=[
            (bug_id, None, None, "RESOLVED", None)
            for bug_id in range(len(descriptions))
        ],
        bug_history=[
            (bug_id, "short_desc", 0, text, None)
            for bug_id, text in enumerate(descriptions)
        ],
        dictionary_words=[("in",), ("the",)],
        bug_templates=[(7, "<product> [npe: lsp parser crash] <details>")],
    )
    phrases_df = discover_templates(spark, tables_dir, f"{tmp_path}/out")
    assert rows(phrases_df) == [
        ("gfx jit oom", 3, 6, None),
        ("npe lsp parser", 3, 5, 7),
    ]
    assert rows(read_output(spark, f"{tmp_path}/out", "proposals")) == [
        ("gfx jit oom", 3, 6)
    ]
