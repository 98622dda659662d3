"""Two-stage pipeline: cluster the resolved bugs, then match each incoming bug to a cluster."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snagmine.operators.bayes import NaiveBayes, fit_classifier
from snagmine.operators.evaluation import fold_accuracy, held_out_predictions
from snagmine.plans.clustering import ClusterRun, cluster_resolved_bugs
from snagmine.plans.topics import DEFAULT_SEED
from snagmine.scratch import materialize, scratch_scope
from snagmine.sources.tables import write_output
from snagmine.sources.word_lists import WordFiles, read_word_list
from snagmine.streaming import intake, sink, tagging

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchingRun:
    """The running streaming query and its output tables."""

    query: StreamingQuery
    predictions: sink.BatchTable
    ledger: sink.BatchTable

    def matches(self) -> DataFrame:
        """Return ``(msg_partition, msg_offset, id, n_known, cluster_id)`` for the bugs processed so far."""
        return (
            self.predictions.result()
            .drop("score")
            .withColumnRenamed("predicted", "cluster_id")
        )


def evaluate_matching(cluster_run: ClusterRun, output_dir: str) -> DataFrame:
    """Cross-validate how accurately a bug's cluster can be predicted from its terms alone.

    Writes the out-of-fold predictions to ``held_out``, and the overall accuracy and the majority-class baseline
    to ``accuracy``. Returns the predictions with both metrics added as columns.
    """
    points = cluster_run.assignments.select("id", "x", "y", "cluster_id")
    predictions = held_out_predictions(
        materialize(cluster_run.corpus.select("id", "terms").join(points, "id")),
        "cluster_id",
    )
    held_out = write_output(
        points.join(predictions.drop("cluster_id"), "id"), output_dir, "held_out"
    )
    weighted_means = (
        (F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name)
        for name in ("accuracy", "baseline_accuracy")
    )
    metrics = write_output(
        fold_accuracy(held_out, "cluster_id").select(*weighted_means),
        output_dir,
        "accuracy",
    ).first()
    log.info(
        "Held-out bugs are matched with an accuracy of %s, against %s for the largest cluster",
        *metrics,
    )
    return held_out.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.asDict().items()}
    )


def match_new_bugs(
    spark: SparkSession,
    input_dir: str,
    dictionary_file: WordFiles,
    messages: DataFrame,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    *,
    live: bool = False,
) -> MatchingRun:
    """Cluster a dump's resolved bugs, train a text classifier on the clusters and start applying it to a stream.

    Writes ``classifier``, ``matches``, ``offsets`` and ``checkpoint`` to `output_dir`, in addition to the outputs
    of the clustering pipeline and `evaluate_matching`. A restart loads the saved classifier and skips the first
    stage, so the same model is used for the whole stream.
    """
    model_dir = f"{output_dir}/classifier"
    if NaiveBayes.is_saved(spark, model_dir):
        log.info("Going on with the classifier in %s", model_dir)
        model = NaiveBayes.load(spark, model_dir)
    else:
        cluster_run = cluster_resolved_bugs(
            spark, input_dir, dictionary_file, output_dir, seed
        )
        with scratch_scope(spark):
            evaluate_matching(cluster_run, output_dir)
            model = fit_classifier(
                cluster_run.corpus.join(cluster_run.assignments, "id"), "cluster_id"
            ).save(model_dir)

    dictionary = materialize(read_word_list(spark, dictionary_file))
    predictions = tagging.predictions(spark, f"{output_dir}/matches", model, dictionary)
    offset_ledger = intake.build_offset_ledger_table(spark, f"{output_dir}/offsets")
    query = sink.start(
        messages,
        predictions,
        offset_ledger,
        checkpoint_dir=f"{output_dir}/checkpoint",
        live=live,
    )
    return MatchingRun(query, predictions, offset_ledger)
