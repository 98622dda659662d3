"""Parquet I/O for a tracker's warehouse tables and for job outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snagmine import schemas
from snagmine.folders import mark_committed

TABLE_SCHEMAS = {
    "bug_reports": schemas.REPORTS_SCHEMA,
    "bug_history": schemas.HISTORY_SCHEMA,
    "bug_labels": schemas.LABELS_SCHEMA,
    "bug_messages": schemas.MESSAGES_SCHEMA,
    "bug_templates": schemas.TEMPLATES_SCHEMA,
    "dump_lines": schemas.DUMP_LINES_SCHEMA,
    "export_files": schemas.EXPORT_FILES_SCHEMA,
    "dictionary_words": schemas.WORDS_SCHEMA,
    "stop_words": schemas.WORDS_SCHEMA,
}


def get_table_path(tables_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(tables_dir, name)
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema` in order and cast them to their declared types."""
    return df.select(
        *(df[field.name].cast(field.dataType) for field in StructType.fromDDL(schema))
    )


def write_output(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write the output table `name`, overwriting the previous run's, and return a scan of it.

    Nothing else in `output_dir` is modified.
    """
    path = f"{output_dir}/{name}"
    df.write.parquet(path, mode="overwrite")
    mark_committed(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table written by `write_output`."""
    return spark.read.parquet(f"{output_dir}/{name}")
