"""Tests for the sparse naive Bayes classifier against the textbook formula and Spark ML."""

import math
import random
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.ml.classification import NaiveBayes as DenseNaiveBayes
from pyspark.ml.feature import CountVectorizerModel

from snagmine.operators import bayes, evaluation
from snagmine.operators.bayes import FEW_CLASSES, NaiveBayes, fit_classifier
from snagmine.scratch import create_local_df
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    collect_plan_metrics,
    rows,
    temporary_settings,
)

TRAINING_SCHEMA = "id bigint, kind int, terms array<string>"
DOCUMENTS_SCHEMA = "id bigint, terms array<string>"


def reference_prediction(
    training_rows: list[tuple], terms: list[str], smoothing: float
) -> tuple[int, int, float]:
    class_counts = Counter(label for _, label, _ in training_rows)
    vocabulary = {term for *_, doc_terms in training_rows for term in doc_terms}
    known_terms = [term for term in terms if term in vocabulary]
    scores = {}
    for label, n_docs in class_counts.items():
        term_counts = Counter(
            term
            for _, doc_label, doc_terms in training_rows
            if doc_label == label
            for term in doc_terms
        )
        scores[label] = math.log(
            (n_docs + smoothing) / (len(training_rows) + smoothing * len(class_counts))
        ) + sum(
            math.log(
                (term_counts[term] + smoothing)
                / (term_counts.total() + smoothing * len(vocabulary))
            )
            for term in known_terms
        )
    best_label = min(
        label for label, score in scores.items() if score >= max(scores.values()) - 1e-9
    )
    return len(known_terms), best_label, scores[best_label]


@pytest.mark.parametrize("few_classes", [FEW_CLASSES, 0])
@pytest.mark.parametrize("smoothing", [1.0, 0.3])
def test_predictions_match_reference(spark, monkeypatch, smoothing, few_classes):
    monkeypatch.setattr(bayes, "FEW_CLASSES", few_classes)
    rng = random.Random(7)
    term_pool = [f"t{i}" for i in range(25)]
    bug_labels = enumerate(rng.choices(range(0, 90, 3), k=70))
    # Classes with high token counts can score below low-count classes that share no terms with the document.
    training_rows = [
        (
            bug_id,
            label,
            ["filler"] * label * 3 + rng.sample(term_pool, min(label // 9, 2)),
        )
        for bug_id, label in bug_labels
    ]
    documents = [
        (bug_id, rng.choices([*term_pool, "unknown"], k=rng.randrange(4)))
        for bug_id in range(300)
    ]

    model = fit_classifier(
        create_local_df(spark, training_rows, TRAINING_SCHEMA),
        "kind",
        smoothing=smoothing,
    )
    expected = [
        (bug_id, *reference_prediction(training_rows, terms, smoothing))
        for bug_id, terms in documents
    ]
    assert any(n_known and label < 9 for _, n_known, label, _ in expected)
    assert_rows(
        model.classify(create_local_df(spark, documents, DOCUMENTS_SCHEMA)), expected
    )


@pytest.mark.parametrize("n_classes", [FEW_CLASSES, FEW_CLASSES + 1])
def test_predicts_every_class_at_and_above_bitmask_limit_without_broadcast_joins(
    spark, n_classes
):
    training_rows = [
        (i, i - 30, [f"own{i}"] * 3 + ["common", f"shared{i % 7}"])
        for i in range(n_classes)
    ]
    documents = [
        (i, [f"own{i}", "common", "unknown", "common"]) for i in range(n_classes)
    ]
    documents += [(-1, []), (-2, ["unknown"]), (-3, ["shared3"] * 5000)]

    model = fit_classifier(
        create_local_df(spark, training_rows, TRAINING_SCHEMA), "kind"
    )
    expected = [
        (bug_id, *reference_prediction(training_rows, terms, 1.0))
        for bug_id, terms in documents
    ]
    assert len({label for _, _, label, _ in expected}) == n_classes
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        assert_rows(
            model.classify(create_local_df(spark, documents, DOCUMENTS_SCHEMA)),
            expected,
        )


def test_common_term_weights_are_shuffled_once_per_document_block(spark, monkeypatch):
    monkeypatch.setattr(bayes, "BLOCK_TERMS", 4000, raising=False)
    training_rows = [(label, label, ["common", f"own{label}"]) for label in range(100)]
    documents = [
        (bug_id, ["common", f"own{bug_id % 100}", "unknown"]) for bug_id in range(3000)
    ]
    model = fit_classifier(
        create_local_df(spark, training_rows, TRAINING_SCHEMA), "kind"
    )
    expected = [
        reference_prediction(training_rows, terms, 1.0) for _, terms in documents[:100]
    ]
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        predictions_df = model.classify(
            create_local_df(spark, documents, DOCUMENTS_SCHEMA)
        )
        assert_rows(
            predictions_df,
            [(bug_id, *expected[bug_id % 100]) for bug_id, _ in documents],
        )
        assert sum(
            collect_plan_metrics(predictions_df, "Exchange", "dataSize")
        ) < 500 * len(documents)


def test_terms_shared_by_all_blocks_are_not_shuffled_per_block(spark, monkeypatch):
    monkeypatch.setattr(bayes, "BLOCK_TERMS", 1000)
    common_terms = [f"common{i}" for i in range(50)]
    training_rows = [
        (label, label, [*common_terms, f"own{label}"]) for label in range(100)
    ]
    documents = [
        (bug_id, [*common_terms, f"own{bug_id % 10}"]) for bug_id in range(200)
    ]
    model = fit_classifier(
        create_local_df(spark, training_rows, TRAINING_SCHEMA), "kind"
    )
    expected = [
        reference_prediction(training_rows, terms, 1.0) for _, terms in documents[:10]
    ]
    predictions_df = model.classify(create_local_df(spark, documents, DOCUMENTS_SCHEMA))
    assert_rows(
        predictions_df, [(bug_id, *expected[bug_id % 10]) for bug_id, _ in documents]
    )
    assert sum(collect_plan_metrics(predictions_df, "Exchange", "dataSize")) < 50 * len(
        common_terms
    ) * len(documents)


def test_folds_stay_isolated_when_weights_are_partially_broadcast(spark, monkeypatch):
    for name, value in {
        "FEW_CLASSES": 0,
        "BLOCK_TERMS": 40,
        "BROADCAST_BYTES": 3000,
    }.items():
        monkeypatch.setattr(bayes, name, value)
    rng = random.Random(9)
    bugs = [
        (bug_id, rng.randrange(12), [f"t{rng.randrange(20)}" for _ in range(5)])
        for bug_id in range(100)
    ]
    training_by_fold = [
        [bug for bug in bugs if bug[0] % 5 != fold] for fold in range(5)
    ]
    expected = [
        (
            bug_id,
            bug_id % 5,
            label,
            reference_prediction(training_by_fold[bug_id % 5], terms, 1.0)[1],
        )
        for bug_id, label, terms in bugs
    ]
    with patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        assert_rows(
            evaluation.held_out_predictions(
                create_local_df(spark, bugs, TRAINING_SCHEMA), "kind"
            ),
            expected,
        )
    assert 1500 < broadcast_spy.call_args.args[0].nbytes <= 3000


def test_many_class_prediction_merges_rows_with_duplicate_or_null_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(bayes, "FEW_CLASSES", 0)
    training_rows = [(1, 0, ["a", "b"]), (2, 1, ["b", "c"])]
    model = fit_classifier(
        create_local_df(spark, training_rows, TRAINING_SCHEMA), "kind"
    )
    docs_df = create_local_df(
        spark,
        [(1, ["a"]), (1, ["c", "c"]), (None, ["a", None]), (None, ["a"])],
        DOCUMENTS_SCHEMA,
    )
    merged_docs = [(1, ["a", "c", "c"]), (None, ["a", "a"])]
    assert_rows(
        model.classify(docs_df),
        [
            (bug_id, *reference_prediction(training_rows, terms, 1.0))
            for bug_id, terms in merged_docs
        ],
    )


def test_parameters_match_spark_ml_dense_model(spark):
    training_df = create_local_df(
        spark,
        [(1, 0, ["a", "a", "b"]), (2, 0, ["c"]), (3, 1, ["b", "c", "c"])],
        TRAINING_SCHEMA,
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        ["a", "b", "c"], "terms", "features"
    )
    dense_model = DenseNaiveBayes(labelCol="kind").fit(
        vectorizer.transform(training_df)
    )
    for label, term, _, log_likelihood, log_prior, _ in rows(
        fit_classifier(training_df, "kind").likelihoods()
    ):
        assert log_likelihood == pytest.approx(
            dense_model.theta[label, "abc".index(term)]
        )
        assert log_prior == pytest.approx(dense_model.pi[label])


def test_saved_model_without_terms_predicts_most_frequent_class_with_ties_to_smallest_label(
    spark, tmp_path
):
    training_df = create_local_df(
        spark, [(name, []) for name in "bbaaA"], "name string, terms array<string>"
    )
    assert not NaiveBayes.is_saved(spark, str(tmp_path))
    fit_classifier(training_df, "name").save(str(tmp_path))
    predictions_df = NaiveBayes.load(spark, str(tmp_path)).classify(
        create_local_df(spark, [(1, ["x"])], DOCUMENTS_SCHEMA)
    )
    assert_rows(predictions_df, [(1, 0, "a", math.log(3 / 8))])


def test_empty_training_set_returns_null_predictions(spark):
    model = fit_classifier(create_local_df(spark, [], TRAINING_SCHEMA), "kind")
    predictions_df = model.classify(
        create_local_df(spark, [(1, ["x"]), (2, [])], DOCUMENTS_SCHEMA)
    )
    assert_rows(predictions_df, [(1, 0, None, None), (2, 0, None, None)])


def test_held_out_predictions_have_no_label_leakage(spark):
    bugs = [
        (bug_id, bug_id % 2, [f"sign{bug_id % 2}"]) for bug_id in range(-20, 20)
    ] + [(100, 7, ["sign1", *["giveaway"] * 9])]
    predictions_df = evaluation.held_out_predictions(
        create_local_df(spark, bugs, TRAINING_SCHEMA), "kind"
    )
    assert_rows(
        predictions_df,
        [(bug_id, bug_id % 5, label, label % 2) for bug_id, label, _ in bugs],
    )


def test_many_class_cross_validation_has_bounded_shuffle_size_per_bug(spark):
    bugs = [
        (bug_id, bug_id % 101, ["common", f"own{bug_id % 101}"])
        for bug_id in range(3030)
    ]
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        predictions_df = evaluation.held_out_predictions(
            create_local_df(spark, bugs, TRAINING_SCHEMA), "kind"
        )
        assert_rows(
            predictions_df,
            [(bug_id, bug_id % 5, label, label) for bug_id, label, _ in bugs],
        )
        assert sum(
            collect_plan_metrics(predictions_df, "Exchange", "dataSize")
        ) < 500 * len(bugs)


def test_single_fold_has_zero_accuracy(spark):
    predictions_df = evaluation.held_out_predictions(
        create_local_df(spark, [(5, 1, ["a"]), (10, 1, ["a"])], TRAINING_SCHEMA), "kind"
    )
    assert_rows(evaluation.fold_accuracy(predictions_df, "kind"), [(0, 2, 0, 0.0, 0.0)])
