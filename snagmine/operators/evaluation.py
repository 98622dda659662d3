"""Cross-validation of the classifier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snagmine.operators.bayes import count_examples, fit_to_counts
from snagmine.scratch import materialize

N_FOLDS = 5


def _out_of_fold_totals(counts: DataFrame, n_folds: int, *measures: str) -> DataFrame:
    """For each fold, sum `measures` over all other folds, keeping rows where the first measure is positive."""

    def sum_excluding_fold(fold: int) -> Column:
        in_fold = (F.col("fold") == fold).cast("int")
        totals = (
            (F.sum(name) - F.sum(F.col(name) * in_fold)).alias(name)
            for name in measures
        )
        return F.struct(F.lit(fold).alias("fold"), *totals)

    keys = counts.drop("fold", *measures).columns
    per_fold = counts.groupBy(*keys).agg(
        F.array(*map(sum_excluding_fold, range(n_folds))).alias("folds")
    )
    return per_fold.select(*keys, F.inline("folds")).filter(F.col(measures[0]) > 0)


def held_out_predictions(
    labelled: DataFrame, label_col: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return ``(id, fold, <label_col>, predicted)``, classifying each bug with a model trained on the other folds.

    Each fold is counted once, and the models of all folds are applied together in one pass.
    """
    bugs = labelled.select(
        "id", F.pmod("id", F.lit(n_folds)).cast("int").alias("fold"), label_col, "terms"
    )
    term_counts, class_sizes = count_examples(bugs, label_col, ["fold"])
    term_counts = _out_of_fold_totals(term_counts, n_folds, "tf")
    class_sizes = _out_of_fold_totals(class_sizes, n_folds, "n_docs", "n_terms")
    models = fit_to_counts(term_counts, class_sizes, by=["fold"])
    return models.classify(bugs).select("id", "fold", label_col, "predicted")


def fold_accuracy(
    predictions: DataFrame, label_col: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Compute each fold's accuracy and a baseline that always predicts the majority class of the other folds."""
    per_class = materialize(
        predictions.groupBy("fold", label_col).agg(
            F.count("*").alias("n"),
            F.count_if(F.col("predicted") == F.col(label_col)).alias("n_correct"),
        )
    )
    training_counts = _out_of_fold_totals(per_class.drop("n_correct"), n_folds, "n")
    majority_classes = training_counts.groupBy("fold").agg(
        F.min_by(label_col, F.struct(-F.col("n"), label_col)).alias("guess")
    )
    baseline_correct = F.when(F.col(label_col) == F.col("guess"), F.col("n")).otherwise(
        0
    )
    return (
        per_class.join(majority_classes, "fold", "left")
        .groupBy("fold")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_correct").alias("n_correct"),
            (F.sum("n_correct") / F.sum("n")).alias("accuracy"),
            (F.sum(baseline_correct) / F.sum("n")).alias("baseline_accuracy"),
        )
    )


def confusion_matrix(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return ``(<label_col>, predicted, n, share)``, the distribution of predictions for each true class."""
    counts = predictions.groupBy(label_col, "predicted").agg(F.count("*").alias("n"))
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(label_col))
    )
