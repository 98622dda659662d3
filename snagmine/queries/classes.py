"""Naive Bayes queries that predict problem class, cluster and assignee from bug terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.operators import evaluation
from snagmine.operators.bayes import fit_classifier
from snagmine.operators.history import final_assignees, open_reports
from snagmine.plans import classification
from snagmine.plans.classification import labelled_corpus
from snagmine.plans.clustering import cluster_by_rules
from snagmine.plans.inputs import Tracker
from snagmine.scratch import new_run_dir
from snagmine.sources.tables import read_table

NO_PREDICTION = -1


def train_classifier(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the problem classifier, and return its parameters."""
    tracker = Tracker.from_tables(spark, tables_dir)
    labels_df = read_table(spark, tables_dir, "bug_labels")
    model_dir = f"{output_dir or new_run_dir(spark, 'classes')}/classifier"
    model = classification.train_classifier(
        tracker, labels_df, "problem_class", model_dir
    )
    return model.likelihoods().withColumnRenamed("label", "problem_class")


def classify_unlabelled_bugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the problem class of each unlabelled bug from its description."""
    tracker = Tracker.from_tables(spark, tables_dir)
    labels_df = read_table(spark, tables_dir, "bug_labels")
    model = fit_classifier(labelled_corpus(tracker, labels_df), "problem_class")
    return model.classify(
        tracker.descriptions(tracker.reports.join(labels_df, "id", "left_anti"))
    )


def classify_held_out_bugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each labelled bug's class and out-of-fold prediction, to help find mislabelled bugs."""
    tracker = Tracker.from_tables(spark, tables_dir)
    labels_df = read_table(spark, tables_dir, "bug_labels")
    return evaluation.held_out_predictions(
        labelled_corpus(tracker, labels_df), "problem_class"
    )


def classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cross-validation accuracy per fold, alongside a majority-class baseline."""
    return evaluation.fold_accuracy(
        classify_held_out_bugs(spark, tables_dir), "problem_class"
    )


def cluster_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the confusion matrix for predicting the deterministic clusters from terms alone."""
    assignments_df = cluster_by_rules(Tracker.from_tables(spark, tables_dir), "terms")
    predictions_df = evaluation.held_out_predictions(assignments_df, "cluster_id")
    return evaluation.confusion_matrix(
        predictions_df.fillna({"predicted": NO_PREDICTION}), "cluster_id"
    )


def recommend_assignee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend an assignee for each open bug, using a model trained on the final assignees of resolved bugs."""
    tracker = Tracker.from_tables(spark, tables_dir)
    model = fit_classifier(
        labelled_corpus(tracker, final_assignees(tracker.history)), "assignee"
    )
    predictions_df = model.classify(tracker.descriptions(open_reports(tracker.reports)))
    return predictions_df.select("id", F.col("predicted").alias("assignee"), "score")


def assignee_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute assignee prediction accuracy per fold, alongside a most-frequent-assignee baseline."""
    tracker = Tracker.from_tables(spark, tables_dir)
    labelled_df = labelled_corpus(tracker, final_assignees(tracker.history))
    return evaluation.fold_accuracy(
        evaluation.held_out_predictions(labelled_df, "assignee"), "assignee"
    )
