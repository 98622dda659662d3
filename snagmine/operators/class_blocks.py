"""Predict the class of each document in a block from the relevant rows of a naive Bayes model."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from snagmine.functions.geometry import TIE_TOLERANCE
from snagmine.functions.ragged import iter_element_batches

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORE_BATCH_SIZE = 1 << 18


def predict_classes(
    documents: pa.Table, block_model: pa.Table, broadcast_terms: pa.Table
) -> pa.Table:
    """Classify documents ``(_row, terms)`` and return ``(_row, n_known, predicted, score)``.

    `block_model` has term rows ``(term, classes, gains)`` and one row ``(_class, label, log_prior, log_unseen)``
    per class of a single classifier, with consecutive class indices. `broadcast_terms` has additional term rows,
    which may belong to any classifier.
    """
    classes = block_model.filter(block_model["_class"].is_valid()).sort_by("_class")
    class_ids, log_prior, log_unseen = (
        classes[name].to_numpy() for name in ("_class", "log_prior", "log_unseen")
    )
    in_classifier = np.isin(
        pc.list_element(broadcast_terms["classes"], 0).to_numpy(), class_ids
    )
    block_terms = (
        block_model.filter(block_model["_class"].is_null())
        .select(broadcast_terms.column_names)
        .cast(broadcast_terms.schema)
    )
    model = pa.concat_tables([broadcast_terms.filter(in_classifier), block_terms])

    terms = documents["terms"].combine_chunks()
    term_indices = pc.index_in(terms.flatten(), model["term"].combine_chunks())
    doc_indices = (
        terms.value_parent_indices().filter(term_indices.is_valid()).to_numpy()
    )
    n_known = np.bincount(doc_indices, minlength=len(terms)).astype(np.int32)
    doc_term_keys, tfs = np.unique(
        doc_indices * len(model) + term_indices.drop_null().to_numpy(),
        return_counts=True,
    )
    doc_indices, model_rows = np.divmod(doc_term_keys, len(model))

    lengths = pc.list_value_length(model["gains"]).to_numpy()
    gains = pc.list_flatten(model["gains"]).to_numpy()
    gain_class_ids = pc.list_flatten(model["classes"]).to_numpy()

    def predict_batch(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        scores = log_prior + n_known[start:end, None] * log_unseen
        batch = slice(*np.searchsorted(doc_indices, [start, end]))
        offsets = (doc_indices[batch] - start) * len(classes) - class_ids[0]
        counts = tfs[batch]
        for items, positions in iter_element_batches(lengths, model_rows[batch]):
            np.add.at(
                scores.reshape(-1),
                offsets[items] + gain_class_ids[positions],
                counts[items] * gains[positions],
            )
        best_indices = (
            scores >= scores.max(axis=1, keepdims=True) - TIE_TOLERANCE
        ).argmax(axis=1)
        return best_indices, scores[np.arange(len(scores)), best_indices]

    predicted = pa.nulls(len(terms), classes["label"].type)
    score = pa.nulls(len(terms), pa.float64())
    if len(classes) and len(terms):
        step = max(1, SCORE_BATCH_SIZE // len(classes))
        label_indices, score = map(
            np.concatenate,
            zip(
                *(
                    predict_batch(start, start + step)
                    for start in range(0, len(terms), step)
                )
            ),
        )
        predicted = classes["label"].take(label_indices)
    return pa.table(
        {
            "_row": documents["_row"],
            "n_known": n_known,
            "predicted": predicted,
            "score": score,
        }
    )
