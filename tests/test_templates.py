"""Tests for longest common runs against brute-force search, and template alignment against hand-computed results."""

import math
import random
from os.path import commonprefix

import pytest

from snagmine import schemas
from snagmine.operators import templates
from snagmine.scratch import create_local_df
from tests.support import assert_rows


@pytest.mark.parametrize("min_length", [1, 2, 3])
def test_longest_common_runs_match_brute_force_search(spark, min_length):
    rng = random.Random(8)
    bugs, template_rows = (
        [(key, rng.choices("abc", k=rng.randrange(12))) for key in range(n)]
        for n in (40, 12)
    )
    expected = []
    for bug_id, terms in bugs:
        for template_id, template_terms in template_rows:
            runs = [
                (commonprefix([terms[i:], template_terms[j:]]), i, j)
                for i in range(len(terms))
                for j in range(len(template_terms))
            ]
            longest_run, i, j = max(
                runs, key=lambda candidate: len(candidate[0]), default=([], 0, 0)
            )
            if len(longest_run) >= min_length:
                expected.append(
                    (bug_id, template_id, len(longest_run), i, j, longest_run)
                )
    actual = templates.longest_common_runs(
        create_local_df(spark, bugs, "id bigint, terms array<string>"),
        create_local_df(
            spark, template_rows, "template_id bigint, terms array<string>"
        ),
        min_length,
    )
    assert_rows(actual, expected)


def test_bugs_are_aligned_on_template_keywords(spark):
    template_rows = [
        (1, "<symptom> [aa the bb cc] <details>"),
        (2, "<product> [xx yy] <version>"),
        (3, "pp pp"),
        (4, None),
    ]
    cleaned_templates = templates.clean_templates(
        create_local_df(spark, template_rows, schemas.TEMPLATES_SCHEMA),
        create_local_df(spark, [("the",)], schemas.WORDS_SCHEMA),
    )
    bugs = [
        (1, "hang now aa bb cc long tail", None, None),
        (2, "aa bb cc", None, None),
        (3, "hang aa bb zz", None, None),
        (4, "cc tail", None, None),
        (5, "noise xx yy noise", "Shell", "3.1"),
        (6, "xx yy", "", None),
        (7, "qq pp pp", "Shell", None),
        (8, "unrelated", "Shell", None),
    ]
    corpus = create_local_df(
        spark, bugs, "id bigint, text string, product string, version string"
    ).selectExpr(
        "*", "split(text, ' ') AS terms", "'ui' AS component", "'linux' AS op_sys"
    )
    assert_rows(
        templates.aligned_similarity(corpus, cleaned_templates),
        [
            (1, 1, 3, 2, ["aa", "bb", "cc"], None, None, 1.0),
            (2, 1, 3, 0, ["aa", "bb", "cc"], None, None, 3 / math.sqrt(3 * 4)),
            (3, 1, 2, 1, ["aa", "bb", "zz"], None, None, 3 / 4),
            (4, 1, 1, 0, ["cc"], None, None, 2 / math.sqrt(2 * 5)),
            (5, 2, 2, 1, ["xx", "yy"], "Shell", "3.1", 1.0),
            (6, 2, 2, 0, ["xx", "yy"], None, None, 2 / math.sqrt(2 * 3)),
            (7, 3, 2, 1, ["pp", "pp"], None, None, 1.0),
        ],
    )
