"""Tests for language identification on synthetic languages."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from snagmine.llm import language
from snagmine.scratch import create_local_df
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import assert_rows, rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# The second language is written in two scripts.
LANGUAGE_VARIANTS = [
    ("aa", "ta ko mi ne su ra lo"),
    ("bb", "brz szk cho wia prz ny"),
    ("bb", "бр шк хо вя пр ни"),
    ("cc", "que eau ion ent le ne"),
]


def draw(seed: int, n: int) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    return [
        (
            i,
            prose(rng, rng.randrange(8, 80), LANGUAGE_VARIANTS[i % 4][1]),
            LANGUAGE_VARIANTS[i % 4][0],
        )
        for i in range(n)
    ]


TRAINING_ROWS = [
    *draw(5, 400),
    (None, None, "aa"),
    (900, "12 !", "dd"),
    (901, "xyzzy plugh", None),
    (901, "", "cc"),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        with_conflicting_columns(
            create_local_df(spark, TRAINING_ROWS, LABELLED_SCHEMA)
        ),
        max_examples=60,
    )


def test_identifies_language_of_held_out_texts(spark, model):
    held_out = draw(6, 200)
    predictions = rows(
        language.identify_languages(
            documents(spark, [text for _, text, _ in held_out]), model
        )
    )
    assert [lang for _, lang, _, _ in predictions] == [lang for *_, lang in held_out]
    assert all(0.2 < score <= 1 for _, _, score, _ in predictions)
    assert sum(rejected for *_, rejected in predictions) <= 2


def reference_ngram_counts(text: str) -> Counter:
    """Count character n-grams per hash bucket using string slicing and pure Python integers."""
    padded = " " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    ngrams = (
        padded[start : start + n]
        for n in (2, 3, 4)
        for start in range(len(padded) - n + 1)
    )
    hashes = (
        sum(ord(c) * 0x9E3779B1**power for power, c in enumerate(reversed(ngram), 1))
        for ngram in ngrams
    )
    return Counter(value % 2**32 >> 16 for value in hashes)


@pytest.mark.parametrize("block_size", [2, 256])
def test_scores_match_tf_idf_cosine_similarity(spark, block_size):
    training, held_out = draw(31, 40), draw(32, 30)
    doc_freqs = Counter(
        bucket for _, text, _ in training for bucket in reference_ngram_counts(text)
    )

    def l2_normalise(vector: dict) -> Counter:
        return Counter(
            {
                bucket: weight / math.hypot(*vector.values())
                for bucket, weight in vector.items()
            }
        )

    def tf_idf(text: str) -> Counter:
        counts = reference_ngram_counts(text).items()
        return l2_normalise(
            {
                b: (1 + math.log(n)) * (1 + math.log((1 + 40) / (1 + doc_freqs[b])))
                for b, n in counts
            }
        )

    def compute_centroid(lang: str) -> Counter:
        return l2_normalise(
            sum(
                (tf_idf(text) for _, text, label in training if label == lang),
                Counter(),
            )
        )

    centroids = {lang: compute_centroid(lang) for lang, _ in LANGUAGE_VARIANTS}
    fitted_model = language.fit_language_model(
        create_local_df(spark, training, LABELLED_SCHEMA), n_centroids=1
    )
    predictions = rows(
        language.identify_languages(
            create_local_df(spark, held_out, LABELLED_SCHEMA),
            fitted_model,
            block_size=block_size,
        )
    )
    for (_, text, _), (_, lang, score, _) in zip(held_out, predictions, strict=True):
        cosines = {
            name: sum(w * centroid[b] for b, w in tf_idf(text).items())
            for name, centroid in centroids.items()
        }
        assert (lang, score) == (
            max(cosines, key=cosines.get),
            pytest.approx(max(cosines.values()), rel=1e-4),
        )


def test_distinguishes_a_thousand_languages(spark):
    rng = random.Random(33)
    syllable_sets = [
        " ".join("".join(rng.choices("abcdefghijklmnop", k=3)) for _ in range(4))
        for _ in range(1000)
    ]
    training, held_out = (
        [
            (i, prose(rng, 30, syllables), f"l{i}")
            for i, syllables in enumerate(syllable_sets)
        ]
        for _ in range(2)
    )
    fitted_model = language.fit_language_model(
        create_local_df(spark, training, LABELLED_SCHEMA)
    )
    input_rows = [*held_out, held_out[0], (None, None, "und")]
    predictions_df = language.identify_languages(
        create_local_df(spark, input_rows, LABELLED_SCHEMA), fitted_model
    )
    assert_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(doc_id, lang) for doc_id, _, lang in input_rows],
    )


def test_idf_uses_all_labelled_texts_regardless_of_max_examples(model):
    doc_freqs = np.zeros(language.N_BUCKETS)
    for _, text, lang in TRAINING_ROWS:
        doc_freqs[list(reference_ngram_counts(text or ""))] += lang is not None
    assert model.idf == pytest.approx(1 + np.log(len(TRAINING_ROWS) / (1 + doc_freqs)))


def test_multi_script_language_has_a_centroid_per_script(model):
    block = model.block()
    lang_centroids = block.centroids[:, [lang == "bb" for lang in block.languages]]
    assert (lang_centroids.T @ lang_centroids).min() < 0.05
    assert set(block.languages) == {"aa", "bb", "cc"}


def test_rejects_unknown_language_but_returns_nearest_match(model):
    lang, score, rejected = model.block().classify("ψυχή θάλασσα ουρανός ta")
    assert (lang, rejected) == ("aa", True) and score < 0.1


def test_long_text_is_not_truncated(model):
    rng = random.Random(7)
    assert (
        model.block().classify(
            prose(rng, 300, LANGUAGE_VARIANTS[0][1])
            + prose(rng, 200_000, LANGUAGE_VARIANTS[3][1])
        )[0]
        == "cc"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    input_rows = [(1, None), (2, ""), (3, "12 + 3 🙂"), (3, "12 + 3 🙂"), (None, " ")]
    predictions_df = language.identify_languages(
        with_conflicting_columns(documents(spark, input_rows)), model
    )
    assert_rows(
        predictions_df, [(doc_id, "und", 0.0, True) for doc_id, _ in input_rows]
    )
    assert rows(language.identify_languages(documents(spark, []), model)) == []


@pytest.mark.parametrize("doc_id", [None, 1])
def test_learns_all_languages_with_duplicate_or_null_ids(spark, doc_id):
    labelled_df = create_local_df(
        spark, [(doc_id, text, lang) for _, text, lang in draw(8, 800)], LABELLED_SCHEMA
    )
    assert set(
        language.fit_language_model(labelled_df, max_examples=10).block().languages
    ) == {"aa", "bb", "cc"}


def test_empty_model_predicts_undetermined(spark):
    empty_model = language.fit_language_model(
        create_local_df(spark, [], LABELLED_SCHEMA)
    )
    assert rows(
        language.identify_languages(documents(spark, ["ta ko"]), empty_model)
    ) == [(0, "und", 0.0, True)]


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = language.fit_language_model(
        create_local_df(spark, [(1, "same", "zz"), (2, "same", "yy")], LABELLED_SCHEMA)
    )
    assert tied_model.block().classify("Same!") == ("yy", pytest.approx(1), False)
