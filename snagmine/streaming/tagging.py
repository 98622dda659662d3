"""Tag each incoming bug with a class or a template, using static models."""

from pyspark.sql import DataFrame, SparkSession

from snagmine.operators.bayes import NaiveBayes
from snagmine.operators.messages import message_corpus
from snagmine.operators.templates import best_templates, clean_templates
from snagmine.scratch import materialize
from snagmine.streaming.sink import BatchTable

_MESSAGE_SCHEMA = "msg_partition int, msg_offset bigint, id bigint"


def predictions(
    spark: SparkSession, folder: str, model: NaiveBayes, dictionary: DataFrame
) -> BatchTable:
    """Build a table of each incoming bug's predicted class, score and number of in-vocabulary terms."""
    schema = (
        f"{_MESSAGE_SCHEMA}, n_known int, predicted {model.label_type}, score double"
    )
    return BatchTable(
        spark,
        folder,
        schema,
        lambda batch: model.classify(_build_batch_corpus(batch, dictionary)),
    )


def build_template_tags_table(
    spark: SparkSession, folder: str, templates: DataFrame, dictionary: DataFrame
) -> BatchTable:
    """Build a table of each incoming bug's most similar template, or null if no template shares a term with it."""
    cleaned_templates = materialize(clean_templates(templates, dictionary))
    schema = f"{_MESSAGE_SCHEMA}, template_id bigint, cosine double"
    return BatchTable(
        spark,
        folder,
        schema,
        lambda batch: best_templates(
            _build_batch_corpus(batch, dictionary), cleaned_templates
        ),
    )


def _build_batch_corpus(batch: DataFrame, dictionary: DataFrame) -> DataFrame:
    return message_corpus(batch, dictionary).drop("sent_at")
