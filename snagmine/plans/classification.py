"""Train text classifiers on resolved bugs to predict a bug's problem class or final assignee."""

from pyspark.sql import DataFrame

from snagmine.operators.bayes import NaiveBayes, fit_classifier
from snagmine.plans.inputs import Tracker
from snagmine.scratch import materialize, scratch_scope


def labelled_corpus(tracker: Tracker, labels: DataFrame) -> DataFrame:
    """Inner join the corpus of resolved bugs with `labels` on ``id`` and materialize the result."""
    return materialize(tracker.corpus().join(labels, "id"))


def train_classifier(
    tracker: Tracker, labels: DataFrame, label_col: str, model_dir: str
) -> NaiveBayes:
    """Train a classifier to predict `label_col` from the terms of resolved bugs, and save it for later jobs."""
    with scratch_scope(tracker.spark):
        return fit_classifier(labelled_corpus(tracker, labels), label_col).save(
            model_dir
        )
