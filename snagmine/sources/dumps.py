"""JSON-lines dumps: a folder with ``reports.json`` and one ``<attribute>.json`` per change log.

Each of these names may be a file or a folder of part files.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.folders import list_child_names, exists
from snagmine.functions.arrays import let
from snagmine.functions.strict_json import parse_object, quote_values
from snagmine.schemas import ATTRIBUTES, REPORT_FIELDS
from snagmine.scratch import create_local_df, materialize
from snagmine.sources import records
from snagmine.sources.records import REPORT_FILE, TRACKER_FILES

_LINES_SCHEMA = "line_id struct<part: string, block: bigint, row: bigint>, file_name string, raw_line string"


class BadDump(ValueError):
    """Raised when a dump is missing or incomplete, or a strict read finds an invalid line."""


def read_lines(
    spark: SparkSession, dump_dir: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read ``(line_id, file_name, raw_line)`` from `file_names` (default: all files), skipping missing files.

    ``line_id`` is a struct that sorts a file's lines in write order.
    """
    if not exists(spark, dump_dir):
        raise BadDump(f"{dump_dir} does not exist")
    line_id = F.struct(
        F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    visible_names = [
        name
        for name in list_child_names(spark, dump_dir)
        if not name.startswith(("_", "."))
    ]
    file_dfs = [
        spark.read.text(f"{dump_dir}/{name}").select(line_id, F.lit(name), "value")
        for name in visible_names
        if file_names is None or name in file_names
    ]
    return reduce(DataFrame.union, file_dfs, create_local_df(spark, [], _LINES_SCHEMA))


def read_tracker(
    spark: SparkSession, dump_dir: str, attributes: Sequence[str] = ATTRIBUTES
) -> tuple[DataFrame, DataFrame]:
    """Read the reports and the change logs for `attributes` from a dump, with strict validation.

    All twelve files are parsed once, eagerly. A missing file or an invalid line raises `BadDump`.
    """
    missing_files = sorted(set(TRACKER_FILES) - set(list_child_names(spark, dump_dir)))
    if missing_files:
        raise BadDump(f"{dump_dir} lacks {', '.join(missing_files)}")
    outcome = F.col("outcome")
    error_message = F.format_string(
        "Invalid line in %s (%s): %s", "file_name", outcome, "raw_line"
    )
    is_requested = F.col("file_name").isin(
        REPORT_FILE, *(f"{attribute}.json" for attribute in attributes)
    )
    row_filter = F.when(outcome == records.VALID, is_requested).when(
        outcome != records.BLANK, F.raise_error(error_message)
    )
    parsed_df = records.parse_lines(
        read_lines(spark, dump_dir, TRACKER_FILES).drop("line_id")
    )
    try:
        valid_df = materialize(parsed_df.filter(row_filter).drop("raw_line"))
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise BadDump(error.getMessageParameters()["errorMessage"]) from error
    return records.valid_reports(valid_df), records.valid_history(valid_df)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return total and distinct line counts and the first line ID per file and validation outcome."""
    line_counts_df = lines_df.groupBy("file_name", "raw_line").agg(
        F.count("*").alias("n"), F.min("line_id").alias("line_id")
    )
    return (
        records.parse_lines(line_counts_df)
        .groupBy("file_name", "outcome")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count("*").alias("n_distinct"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def _filter_report_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("file_name") == REPORT_FILE)


def infer_report_schema(lines_df: DataFrame) -> str | None:
    """Infer the merged schema of all report lines. Fields with mixed types are reported as VARIANT."""
    json_objects_df = _filter_report_lines(lines_df).filter(
        parse_object(F.col("raw_line")).isNotNull()
    )
    return json_objects_df.select(
        F.schema_of_variant_agg(F.try_parse_json("raw_line"))
    ).first()[0]


def infer_reports(lines_df: DataFrame) -> DataFrame:
    """Parse valid reports without a declared schema, listing unknown non-null fields in ``extra_fields``."""
    raw_line = F.col("raw_line")

    def parse_entries(entries: Column) -> Column:
        def get_field(name: str) -> Column:
            matching_entries = F.filter(entries, lambda entry: entry["key"] == name)
            return F.try_element_at(matching_entries, F.lit(-1))["value"]

        known_fields = F.struct(
            *(
                get_field(name).alias(name)
                for name in ("id", "opening", *records.TEXT_FIELDS)
            )
        )
        populated_keys = F.filter(entries, lambda entry: entry["value"].isNotNull())[
            "key"
        ]
        extra_fields = F.sort_array(
            F.array_except(populated_keys, F.lit(["id", *REPORT_FIELDS]))
        )
        record = let(
            F.when(entries.isNotNull(), known_fields),
            lambda fields: records.build_typed_record(
                raw_line, fields, fields["opening"]
            ),
        )
        return F.struct(record.alias("record"), extra_fields.alias("extra_fields"))

    parsed_line = let(
        F.map_entries(parse_object(quote_values(raw_line))), parse_entries
    )
    parsed_df = (
        _filter_report_lines(lines_df)
        .select("file_name", F.inline(F.array(parsed_line)))
        .select("*", "record.*")
    )
    return records.valid_reports(parsed_df, "extra_fields").select(
        "id", *REPORT_FIELDS, "extra_fields"
    )
