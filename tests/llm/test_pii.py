"""Tests for PII sanitisation against reference regexes and counts. All addresses, numbers and names are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from snagmine.llm import disclosure, pii
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    assert_scalable_plan,
    get_physical_plan,
    rows,
    temporary_settings,
)


def digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(number: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def plain_entities(text: str) -> list[tuple[int, int, str]]:
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_spans(sanitised_df) -> list[list[tuple]]:
    return [
        [tuple(span)[:3] for span in row.spans]
        for row in sanitised_df.orderBy("doc_id").collect()
    ]


def test_detected_entities_match_reference_regexes(spark):
    rng = random.Random(14)
    fragments = [*"a.@+- ()1🙂é\n\ufeff", "255", "256", "007", "1.2.3.4", "x@y.example"]
    fragments += ["4111 1111 1111 1111", "+1 555 0100"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ] + ["a@b.c+d@e.f_g@h.i"]
    expected = [plain_entities(text) for text in texts]
    assert {kind for spans in expected for *_, kind in spans} == set(REFERENCE_RULES)
    actual = collect_spans(pii.sanitise(documents(spark, texts)))
    assert [
        [span for span in spans if span[2] in REFERENCE_RULES] for spans in actual
    ] == expected


def test_fully_masks_overlapping_entities(spark):
    texts = [
        "🙂 10.0.0.1@mail.example,\ufeffé",
        "a@b.example\ufeff +1 20.30.40.50 9 x",
        "4111-1111-1111-1111",
    ]
    masked = ["🙂 [IP][EMAIL],\ufeffé", "[EMAIL]\ufeff [PHONE] x", "[CARD]"]
    assert_rows(
        pii.sanitise(documents(spark, [*texts, "é x"]), spans_column=None),
        enumerate([*masked, "é x"]),
    )
    without_unique_words = [text.rstrip("éx") for text in masked]
    assert_rows(
        pii.sanitise(documents(spark, texts), spans_column=None),
        enumerate(without_unique_words),
    )


def test_redacts_quasi_identifiers_only_in_texts_containing_the_entity(spark):
    texts = [
        "Ask Quillon at quillon@mail.example in Zarnow, flat 77b, about the tea",
        "the flat 77b of QUILLON is in Zarnow: Quillon@Mail.example",
        "Zarnow has no flat 77b",
        "the hapax of other@mail.example",
        *(f"the flat in town {'x' * n}" for n in range(300)),
    ]
    expected = [
        "   [EMAIL] in [NAME], flat [CODE],  the tea",
        "the flat [CODE] of   in [NAME]: [EMAIL]",
        texts[2],
        "the  of [EMAIL]",
    ]
    sanitised_df = pii.sanitise(documents(spark, texts))
    assert_rows(sanitised_df.drop("spans"), enumerate(expected + texts[4:]))
    spans = [(15, 35, "email"), (39, 45, "generalised"), (52, 55, "generalised")]
    spans += [
        (0, 3, "removed"),
        (4, 11, "removed"),
        (12, 14, "removed"),
        (57, 62, "removed"),
    ]
    assert collect_spans(sanitised_df)[0] == spans


def test_counts_term_entity_cooccurrence_at_any_distance(spark):
    gap = " the" * 3000
    texts = [
        f"near a@b.example{gap} far",
        f"a@b.example near{gap} far",
        f"near{gap} a@b.example",
        *["the"] * 500,
    ]
    expected = [f" [EMAIL]{gap} ", f"[EMAIL] {gap} ", f"{gap} [EMAIL]", *texts[3:]]
    assert_rows(
        pii.sanitise(documents(spark, texts), spans_column=None), enumerate(expected)
    )


def test_removes_recurring_names_from_overlapping_multi_block_lists(spark):
    rng = random.Random(17)
    id_lists = [rng.sample(range(700), 350) for _ in range(11)]
    id_lists[0].append(700)
    gap = " the" * 200
    texts = [
        " ".join([*(f"n{i}x" for i in ids), gap, *(f"u{i}@mail.example" for i in ids)])
        for ids in id_lists
    ]
    id_counts = Counter(i for ids in id_lists for i in ids)
    masked = [
        " ".join(
            [
                *(f"n{i}x" * (id_counts[i] < 2) for i in ids),
                gap,
                *["[EMAIL]"] * len(ids),
            ]
        )
        for ids in id_lists
    ]
    assert_rows(
        pii.sanitise(documents(spark, [*texts, "the"]), spans_column=None),
        enumerate([*masked, "the"]),
    )


@pytest.mark.parametrize(
    "n_copies, n_others", [(1, 600), (2, 600), (1000, 600), (1, 3)]
)
def test_removes_unique_name_near_email_regardless_of_corpus_size_or_duplicates(
    spark, n_copies, n_others
):
    suffix = " and the tea" * 5 + " hapax"
    filler_texts = ["ask at and the tea"] * n_others
    texts = [f"ask Zebulon at z@mail.example{suffix}"] * n_copies + filler_texts
    expected = [f"ask  at [EMAIL]{suffix}"] * n_copies + filler_texts
    assert_rows(
        pii.sanitise(documents(spark, texts), spans_column=None), enumerate(expected)
    )


def test_pair_count_scales_linearly_for_overlapping_address_lists(spark):
    def count_pair_rows(n_people: int) -> int:
        rng = random.Random(n_people)
        id_lists = [rng.sample(range(n_people), n_people // 2) for _ in range(20)]
        # Omit the name from about 10% of entries so that names and addresses do not always co-occur.
        texts = [
            "\n".join(
                f"n{i}x " * (rng.random() < 0.9) + f"u{i}@mail.example" for i in ids
            )
            for ids in id_lists
        ]
        with (
            patch.object(pii, "run_phase", lambda _, compute: compute()),
            patch.object(
                disclosure, "_possible", wraps=disclosure._possible
            ) as candidates_spy,
            patch.object(
                disclosure, "_counted", wraps=disclosure._counted
            ) as count_spy,
        ):
            sanitised_rows = rows(
                pii.sanitise(
                    documents(spark, texts + ["plain words"] * 2000), spans_column=None
                )
            )
        assert not any("x" in text for _, text in sanitised_rows)
        n_verified = sum(
            call.args[0].join(call.args[1], "term_group").count()
            for call in count_spy.call_args_list
        )
        return candidates_spy.call_args.args[0].count() + n_verified

    assert count_pair_rows(1000) < 2.2 * count_pair_rows(500) < 50_000


@pytest.mark.parametrize("seed, min_texts", [(15, 2), (35, 3)])
def test_disclosure_spans_match_reference(spark, seed, min_texts):
    rng = random.Random(seed)
    people = [(f"p{i}@mail.example", prose(rng, 6)) for i in range(25)]

    def random_text() -> str:
        mentioned = rng.choices(people, [8] + [1] * 24, k=rng.randrange(3))
        mentions = (
            " ".join([email, *rng.sample(words.split(), 3)])
            for email, words in mentioned
        )
        return " ".join([prose(rng, 5), *mentions])

    texts = [random_text() for _ in range(150)]
    texts += texts[:20]
    postings = defaultdict(set)
    for i, text in enumerate(texts):
        for token in [*re.findall(r"\w+", text), *re.findall(r"\S+@\S+", text)]:
            postings[token].add(i)

    nearby_pairs = {
        (email[0], word[0])
        for text in texts
        for email in re.finditer(r"\S+@\S+", text)
        for word in re.finditer(r"\S+", text)
        if max(email.start() - word.end(), word.start() - email.end()) <= 30
    }

    def classify_term(term: str, text: str) -> str | None:
        scores = [
            1
            - math.log(len(postings[term]) / len(shared_doc_ids))
            / math.log(len(texts) / len(postings[email]))
            for email in re.findall(r"\S+@\S+", text)
            if (shared_doc_ids := postings[email] & postings[term])
            if len({texts[i] for i in shared_doc_ids}) >= min_texts
            or (email, term) in nearby_pairs
        ]
        return (
            "removed"
            if max(scores, default=0) >= 0.95
            else "generalised" if max(scores, default=0) >= 0.6 else None
        )

    def reference_spans(text: str) -> list[tuple]:
        word_spans = [
            (*word.span(), classify_term(word[0], text))
            for word in re.finditer(r"\S+", text)
            if "@" not in word[0]
        ]
        return plain_entities(text) + sorted(
            (span for span in word_spans if span[2]), key=lambda span: span[::-1]
        )

    expected = [reference_spans(text) for text in texts]
    assert {kind for spans in expected for *_, kind in spans} == {
        "email",
        "generalised",
        "removed",
    }
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        sanitised_df = pii.sanitise(
            documents(spark, texts),
            generalise_at=0.6,
            remove_at=0.95,
            min_texts=min_texts,
        )
        assert collect_spans(sanitised_df) == expected
        assert_scalable_plan(sanitised_df)
        assert not re.search("Python|Pandas|Arrow", get_physical_plan(sanitised_df))


def test_avoids_quadratic_time_on_long_character_runs_and_lists(spark):
    addresses = " ".join(f"u{i}@mail.example n{i}x" for i in range(5000))
    runs = [
        "a" * 300_000 + "@",
        "1 " * 100_000,
        "7" * 200_000 + ".1",
        "+1" + "(" * 100_000,
    ]
    texts = [addresses, f"{addresses} ", "a@b" + ".c" * 100_000, *runs]
    masked = [
        " ".join(["[EMAIL] "] * 5000),
        " ".join(["[EMAIL] "] * 5000) + " ",
        "[EMAIL]",
        *runs,
    ]
    assert rows(pii.sanitise(documents(spark, texts), spans_column=None)) == list(
        enumerate(masked)
    )


def test_avoids_join_explosion_on_term_repeated_near_many_emails(spark):
    filler_texts = ["plain words"] * 600
    texts = [
        "\n".join(f"Subscriber u{i}@mail.example" for i in range(20_000)),
        *filler_texts,
    ]
    masked = ["\n".join([" [EMAIL]"] * 20_000), *filler_texts]
    assert rows(pii.sanitise(documents(spark, texts), spans_column=None)) == list(
        enumerate(masked)
    )


def test_preserves_edge_case_rows_and_other_columns(spark):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "me a@b.example"),
        (3, "me a@b.example"),
        (None, "1.2.3.4"),
        (3, "just 3"),
    ]
    input_df = with_conflicting_columns(documents(spark, input_rows))
    sanitised_df = pii.sanitise(input_df)
    assert sanitised_df.columns == [*input_df.columns, "spans"]
    masked = [None, "", " [EMAIL]", " [EMAIL]", "[IP]", "just 3"]
    assert_rows(
        sanitised_df.select("doc_id", "text", "key"),
        [(row[0], text, "mine") for row, text in zip(input_rows, masked)],
    )


def test_empty_input_returns_no_rows(spark):
    assert pii.sanitise(documents(spark, [])).collect() == []
