"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.scratch import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"

# Names that the operators use for their intermediate and output columns.
INTERNAL_COLUMN_NAMES = (
    "row key n count fingerprint component_id ids score keep label evidence host path term entities terms line leaf "
    "dropped holder text_key shard block query query_id rank start length size offset turn"
).split()


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text)`` pairs or from plain texts, numbered from 0."""
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, records, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("mine") for name in INTERNAL_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


def prose(
    rng: random.Random, n_words: int, syllables: str = "ta ko mi ne su ra lo pe di vu"
) -> str:
    """Generate random text from `syllables`, mixing short filler words with longer ones."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    )
