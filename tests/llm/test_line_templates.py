"""Tests for recurring-line removal, using handwritten cases and a pure Python reference implementation."""

import math
import random
from collections import Counter, defaultdict
from string import ascii_lowercase

import pytest

from snagmine.llm.line_templates import drop_recurring_lines
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    assert_scalable_plan,
    rows,
    temporary_settings,
)


def mask_line(line: str) -> tuple[str, ...]:
    tokens = tuple(
        "<*>" if any(map(str.isdigit, token)) else token for token in line.split()
    )
    return tokens if len(tokens) - tokens.count("<*>") >= 2 else tuple(line.split())


def reference_drop_template_lines(texts: list[str]) -> list[str]:
    variants = {mask_line(line) for text in texts for line in text.split("\n")}
    prefixes = {variant: variant[:-1][:2] for variant in variants}
    counts = Counter(
        (len(v), prefixes[v], pos, token)
        for v in variants
        for pos, token in enumerate(v)
    )

    def build_pattern(
        variant: tuple, min_tokens: int, ignored_token: str | None = None
    ) -> tuple[str, ...]:
        support = [
            counts[len(variant), prefixes[variant], *field]
            * (field[1] != ignored_token)
            for field in enumerate(variant)
        ]
        min_support = sorted(support)[-min_tokens] if min_tokens < len(variant) else 0
        return tuple(
            token if count >= min_support else "<*>"
            for token, count in zip(variant, support)
        )

    def is_content(variant: tuple) -> bool:
        return variant[-1] != "<*>" and (
            variant[0] in ("-", "*", "•", "#") or variant[-1].endswith((".", "!", "?"))
        )

    def get_baseline_count(prefix: tuple) -> int:
        length_counts = Counter(
            len(variant)
            for variant in variants
            if variant[:-1][: len(prefix)] == prefix
        )
        return sorted([*length_counts.values(), 0, 0, 0, 0, 0])[-5]

    loose_patterns = {
        v: build_pattern(v, math.ceil((len(v) - v.count("<*>")) / 2), "<*>")
        for v in variants
        if len(v) > 1
    }
    loose_patterns = {
        v: pattern
        for v, pattern in loose_patterns.items()
        if not (pattern[-1] == "<*>" and is_content(v))
    }
    frequent_patterns = {
        pattern
        for pattern, n in Counter(loose_patterns.values()).items()
        if n >= 10 and n >= 4 * get_baseline_count(pattern[:-1][:2])
    }

    def get_template(line: str) -> tuple[str, ...]:
        variant = mask_line(line)
        min_tokens = max(4, math.ceil(7 * len(variant) / 10))
        return (
            loose_patterns[variant]
            if loose_patterns.get(variant) in frequent_patterns
            else build_pattern(variant, min_tokens)
        )

    texts_by_template = defaultdict(set)
    for text in texts:
        for line in filter(str.strip, text.split("\n")):
            texts_by_template[get_template(line)].add(text)
    return [
        "\n".join(
            line
            for line in text.split("\n")
            if len(texts_by_template[get_template(line)]) < 3
        )
        for text in texts
    ]


def test_drops_template_lines_regardless_of_field_values(spark):
    texts = [
        f"Posted by {name} on 2024-01-0{day} in News\nOnly {name} wrote this.\n\n{day} {day}.5 7\nPage {day} of 9"
        for day, name in enumerate(["ann", "bob", "cy"], 1)
    ]
    expected = [
        (i, "\n".join(text.split("\n")[1:4]), 2) for i, text in enumerate(texts)
    ]
    assert_rows(drop_recurring_lines(documents(spark, texts)), expected)


def test_drops_short_templates_but_keeps_prose_with_common_prefix(spark):
    rng = random.Random(36)

    def random_words(n: int) -> str:
        return " ".join("".join(rng.choices(ascii_lowercase, k=7)) for _ in range(n))

    def make_prose_lines() -> list[str]:
        return [
            f"It was {random_words(1)}.",
            f"We saw {random_words(rng.randrange(1, 9))}",
            f"- {random_words(1)}",
            f"7 8 9 {random_words(2)}",
        ]

    bodies = ["\n".join(make_prose_lines()) for _ in range(500)]
    texts = [
        f"Posted by {random_words(1)}\n{body}\nWritten by {random_words(2)} in News\nAuthor: {random_words(1)}"
        for body in bodies
    ]
    assert_rows(
        drop_recurring_lines(documents(spark, texts)),
        [(i, body, 3) for i, body in enumerate(bodies)],
    )


def test_lines_varying_at_different_positions_share_one_template(spark):
    words = "do not reply to this message as nobody reads it".split()
    texts = [" ".join([*words[:pos], "edited", *words[pos + 1 :]]) for pos in (3, 5, 8)]
    assert_rows(
        drop_recurring_lines(documents(spark, texts)), [(i, "", 1) for i in range(3)]
    )


@pytest.mark.parametrize("group_tokens", [150, 250_000])
def test_large_leaf_groups_match_reference(spark, group_tokens):
    rng = random.Random(11)
    templates = [
        "Sent from {} by way of {} with love today",
        "Sent from my phone at {} so be kind please",
        "© {} Ltd",
    ]
    templates += ["Seen by {}", "Seen by {} {}.", "Filed under {} {} today"]
    templates += [f"Sent from {prose(rng, 7)} {{}}" for _ in range(40)]

    def random_line() -> str:
        fields = (
            rng.choice([prose(rng, 1), "home", str(rng.randrange(99))])
            for _ in range(2)
        )
        return rng.choice(
            [
                rng.choice(templates[:6]),
                rng.choice(templates),
                prose(rng, rng.randrange(9)),
            ]
        ).format(*fields)

    texts = ["\n".join(random_line() for _ in range(4)) for _ in range(200)]
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        cleaned_df = drop_recurring_lines(
            documents(spark, texts), group_tokens=group_tokens, count_column=None
        )
        assert_scalable_plan(cleaned_df)
        assert_rows(cleaned_df, enumerate(reference_drop_template_lines(texts)))


def test_duplicate_texts_and_repeated_lines_within_a_text_count_once(spark):
    input_rows = [
        (1, "a b\nc"),
        (1, "a b\nc"),
        (2, "a b\nc"),
        (3, "a b\na b\na b"),
        (4, None),
        (5, ""),
        (None, "\n \n"),
    ]
    assert_rows(
        drop_recurring_lines(documents(spark, input_rows)),
        [(*row, 0) for row in input_rows],
    )


def test_keep_first_retains_template_in_first_text_and_preserves_other_columns(spark):
    long_text = "\n".join(prose(random.Random(seed), 12) for seed in range(20_000))
    input_rows = [
        (9, "menu\r\nnine"),
        (2, "menu\ntwo"),
        (5, "menu\ntwo"),
        (None, "menu"),
        (7, f"{long_text}\nmenu"),
    ]
    input_df = with_conflicting_columns(documents(spark, input_rows))
    cleaned_df = drop_recurring_lines(input_df, keep_first=True, count_column="count")
    assert cleaned_df.columns == input_df.columns
    expected = [
        (9, "nine", 1),
        (2, "menu\ntwo", 0),
        (5, "menu\ntwo", 0),
        (None, "", 1),
        (7, long_text, 1),
    ]
    assert_rows(
        cleaned_df.select("doc_id", "text", "count", "dropped"),
        [(*row, "mine") for row in expected],
    )


def test_detects_templates_in_very_long_lines(spark):
    common_prefix = prose(random.Random(16), 60_000)
    texts = [f"{common_prefix} {name}\n{name}" for name in ("ann", "bob", "cy")]
    assert rows(drop_recurring_lines(documents(spark, texts))) == [
        (0, "ann", 1),
        (1, "bob", 1),
        (2, "cy", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_recurring_lines(documents(spark, []))) == []
