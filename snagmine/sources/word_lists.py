"""Read word lists, such as a system dictionary or a stop word list."""

from pyspark.sql import DataFrame, SparkSession

# One file path, or several paths that are read as a single word list.
WordFiles = str | list[str]


def read_word_list(spark: SparkSession, path: WordFiles) -> DataFrame:
    """Read the distinct lines into a ``term`` column.

    Lines may end in LF or CRLF, and the trailing newline is optional. Case and whitespace are preserved.
    """
    return spark.read.text(path).toDF("term").distinct()
