"""Read whole-file exports: one JSON object per file with an array of records, e.g. ``{"cc": [...]}``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.functions.strict_json import is_object, raw_array_elements
from snagmine.sources.listing import list_empty_files
from snagmine.sources.records import TRACKER_FILES, parse_lines

UNREADABLE_FILE = "unreadable_file"

_EXPORT_NAME_PATTERN = r"\A(?:(-?\d+)\.)?(.*)\z"


def read_export_files(
    spark: SparkSession, export_dir: str, file_names: Sequence[str] = TRACKER_FILES
) -> DataFrame:
    """Recursively read the exports matching `file_names` as ``(export_id, file_name, file_text)``.

    Files are named ``<export_id>.<file_name>``, e.g. ``17.cc.json``; without the numeric prefix,
    ``export_id`` is null. Zero-byte files have an empty ``file_text``.
    """

    def parse_file_name(name: Column) -> list[Column]:
        return [
            F.regexp_extract(name, _EXPORT_NAME_PATTERN, 1)
            .try_cast("bigint")
            .alias("export_id"),
            F.regexp_extract(name, _EXPORT_NAME_PATTERN, 2).alias("file_name"),
        ]

    binary_df = spark.read.load(
        export_dir,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*{" + ",".join(file_names) + "}",
    )
    files_df = binary_df.select(
        *parse_file_name(F.col("_metadata.file_name")),
        F.col("content").cast("string").alias("file_text")
    )
    empty_files_df = list_empty_files(spark, export_dir).select(
        *parse_file_name(F.col("name")), F.lit("").alias("file_text")
    )
    return files_df.unionByName(empty_files_df).filter(
        F.col("file_name").isin(*file_names)
    )


def validate_exports(files_df: DataFrame) -> DataFrame:
    """Return one validated row per array element, and one row with the full text of each unreadable file.

    A file is readable only if it is a single JSON object with an array keyed by the file's base name.
    Truncated files are rejected entirely, whereas an invalid element does not affect other elements.
    """
    file_text = F.col("file_text")

    def build_entry(raw_line: Column, is_readable: bool) -> Column:
        return F.struct(
            raw_line.alias("raw_line"), F.lit(is_readable).alias("readable")
        )

    records = F.when(
        is_object(file_text),
        raw_array_elements(file_text, F.substring_index("file_name", ".", 1)),
    )
    entries = F.coalesce(
        F.transform(records, lambda record: build_entry(record, True)),
        F.array(build_entry(file_text, False)),
    )
    lines_df = files_df.select("export_id", "file_name", F.inline(entries))
    outcome = F.when(F.col("readable"), F.col("outcome")).otherwise(UNREADABLE_FILE)
    return parse_lines(lines_df).withColumn("outcome", outcome).drop("readable")
