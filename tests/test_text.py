"""Tests for the text cleaning rules. All addresses and phone numbers are synthetic."""

import random
import re

from pyspark.sql import functions as F

from snagmine.functions import text
from snagmine.functions.arrays import count_vector
from snagmine.operators.corpus import clean_texts
from snagmine.scratch import create_local_df
from tests.support import assert_rows

NORMALIZED_TOKENS = {
    "NPE!": "npe",
    "foo(bar)": "foobar",
    "a,b": "ab",
    "ui-.": "ui",
    "ui.-": "ui.",
    "--verbose": "-verbose",
}
UNCHANGED_TOKENS = [
    "a.b@c.example",
    "555-0134",
    "123456789",
    "2015-12-31",
    "00:15:00",
    "thread",
    "éted",
    "it's",
    "🐞🐞",
]
TOO_SHORT_TOKENS = ["x", "...", "---", "🐞", "", None]
NOISE_TOKENS = {
    "1234-5678-9012": "ticket",
    "a@b.example": "email",
    "1-800-5550134": "phone",
    "1234567890": "number",
    "12/31/2015": "date",
    "29:99:99": "time",
    "9:15": "short_time",
    "09:15:00x123": "long_time",
    "......": "run",
    "<a\N{LINE SEPARATOR}b>": "tag",
    "string": "inflected",
    "httped": "inflected",
    "httpclient": "link",
}


def plain_tokens(raw: str) -> list[str]:
    tokens = re.split(
        "[ \t\n\r]", "".join(c for c in raw.lower() if c not in text.DELETED_CHARACTERS)
    )
    for trim in (str.removesuffix, str.removeprefix):
        for punctuation in ".:~-":
            tokens = [trim(token, punctuation) for token in tokens]
    return [token for token in tokens if len(token) > 1]


def test_cleaning_normalizes_and_filters_single_tokens(spark):
    cases = [
        *((raw, [cleaned]) for raw, cleaned in NORMALIZED_TOKENS.items()),
        *((raw, [raw]) for raw in UNCHANGED_TOKENS),
        *((raw, []) for raw in [*TOO_SHORT_TOKENS, *NOISE_TOKENS, "THE"]),
    ]
    texts = create_local_df(
        spark, enumerate(raw for raw, _ in cases), "id int, raw string"
    )
    dictionary = create_local_df(
        spark, [("the",), ("the",), ("Thread",), ("npe ",), ("",)], "term string"
    )
    assert_rows(clean_texts(texts, F.col("raw"), dictionary).drop("id"), cases)


def test_noise_kind_uses_first_matching_pattern(spark):
    assert set(NOISE_TOKENS.values()) == set(text.NOISE_PATTERNS)
    tokens = create_local_df(
        spark, [(token,) for token in NOISE_TOKENS], "token string"
    )
    assert_rows(
        tokens.select("token", text.noise_kind(F.col("token"))), NOISE_TOKENS.items()
    )


def test_cleaning_removes_only_selected_noise_kinds(spark):
    tokens = create_local_df(
        spark, [(token,) for token in NOISE_TOKENS], "token string"
    )
    cleaned = clean_texts(
        tokens,
        F.col("token"),
        create_local_df(spark, [], "term string"),
        ["token"],
        ["date", "run"],
    )
    assert_rows(
        cleaned.filter("size(terms) = 0").select("token"),
        [("12/31/2015",), ("......",)],
    )


def test_single_pass_tokenizer_matches_split_and_trim_reference(spark):
    rng = random.Random(1)
    raw_texts = [
        "".join(rng.choices("aB..::~~--  \t\r\n(,\xa0é🐞", k=rng.randrange(14)))
        for _ in range(20_000)
    ]
    texts = create_local_df(spark, enumerate(raw_texts), "id int, raw string")
    assert_rows(
        texts.select("id", text.tokenize(F.col("raw"))),
        enumerate(map(plain_tokens, raw_texts)),
    )


def test_long_text_is_cleaned_and_counted_without_truncation(spark):
    words = [f"w{index % 50_000}_x" for index in range(200_000)]
    texts = create_local_df(spark, [(1, " ".join(words))], "id int, raw string")
    cleaned = clean_texts(
        texts, F.col("raw"), create_local_df(spark, [], "term string")
    )
    assert cleaned.first().terms == words
    counts = cleaned.select(F.inline(count_vector(F.col("terms"))))
    assert_rows(counts.groupBy("tf", "norm2").count(), [(4, 800_000, 50_000)])
