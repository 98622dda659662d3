"""Convert raw documents to packed training sequences in five stages, each reading the previous stage's output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py TABLES_DIR OUTPUT_DIR

Every stage except the last preserves its input columns, and stages that modify the text recompute ``n_chars`` if it
is present. Long texts are not truncated. See each stage's operator for how it handles null and empty texts, missing
ids and duplicate rows. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.llm import line_templates, pii, quality, queries, simhash
from snagmine.scratch import new_run_dir, scratch_scope
from snagmine.session import get_or_create_session


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Null and blank texts are dropped."""
    return quality.drop_low_quality(docs, queries.quality_by_source(docs, tables_dir))


def drop_boilerplate(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Remove recurring lines from all but the first document, so each near-duplicate group keeps one intact member."""
    return _recompute_n_chars(
        line_templates.drop_recurring_lines(docs, keep_first=True, count_column=None)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Texts left empty form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Mask PII: addresses, numbers and the words that could reveal them. Texts without PII are unchanged."""
    return _recompute_n_chars(pii.sanitise(docs, spans_column=None))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack, returning each chunk's ids and position. `packing.assemble_sequences` joins and pads them."""
    return queries.pack_with_checksums(docs, "ids")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in `tables_dir` and return the final stage's output.

    Each stage writes to a new subdirectory of `output_dir`, which defaults to a new run directory in shared storage.
    """
    output_dir = output_dir or new_run_dir(spark, "corpus")
    docs = queries.read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result_df = stage(spark, docs, tables_dir)
            result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    run(get_or_create_session(), *sys.argv[1:])
