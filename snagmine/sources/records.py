"""Parse and validate the JSON records in dumps, exports and messages.

A record is valid if it is exactly one JSON object, its ``id`` is an integer, and its timestamp is an integer,
null or missing. Integers may be quoted. Unknown fields are ignored, and a non-string value in a text field
is preserved as its raw JSON text.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.functions.arrays import let, evaluate_once
from snagmine.functions.strict_json import (
    as_integer,
    object_schema,
    parse_object,
    quote_values,
)
from snagmine.schemas import ATTRIBUTES

REPORT_FILE = "reports.json"
LOG_FILES = tuple(f"{attribute}.json" for attribute in ATTRIBUTES)
TRACKER_FILES = (REPORT_FILE, *LOG_FILES)

VALID = "valid"
BLANK = "blank"
MALFORMED = "malformed"
BAD_ID = "bad_id"
BAD_TIME = "bad_time"
UNKNOWN_FILE = "unknown_file"

REPORT_TEXT_FIELDS = ("reporter", "current_status", "current_resolution")
LOG_TEXT_FIELDS = ("what", "who")
TEXT_FIELDS = (*REPORT_TEXT_FIELDS, *LOG_TEXT_FIELDS)

_TIME_FIELDS = ("opening", "when")
_FIELDS = ("id", *_TIME_FIELDS, *TEXT_FIELDS)
# Integer fields are also declared as strings, so quoted integers can be parsed and invalid ones reported.
_RECORD_TYPE = object_schema(", ".join(f"`{name}` string" for name in _FIELDS))

# Fast path: nearly all records have known fields in the usual order, unquoted integers and no string escapes.
# One regex match validates such a record and extracts its values. String captures include the opening quote.
_INTEGER = r"(0|-?[1-9][0-9]{0,17}+)"
_STRING = r'("[^"\\\x00-\x1f]*+)"'
_SIMPLE_RECORD_PATTERN = (
    rf'\A\{{"id": ?{_INTEGER}'
    + "".join(
        f'(?:, ?"{name}": ?(?:{_STRING if name in TEXT_FIELDS else _INTEGER}|null))?+'
        for name in _FIELDS[1:]
    )
    + r"\}\z"
)
_VALUE_DELIMITER = "\x01"


def build_typed_record(raw_json: Column, fields: Column, raw_time: Column) -> Column:
    """Build a struct of ``outcome``, ``id``, ``time`` and the text fields from a record's parsed `fields`."""
    typed_id = as_integer(fields["id"])
    typed_time = as_integer(raw_time)
    outcome = (
        F.when(
            fields.isNull(),
            F.when(raw_json.rlike(r"\A[ \t]*\z"), BLANK).otherwise(MALFORMED),
        )
        .when(typed_id.isNull(), BAD_ID)
        .when(raw_time.isNotNull() & typed_time.isNull(), BAD_TIME)
        .otherwise(VALID)
    )
    return F.struct(
        outcome.alias("outcome"),
        typed_id.alias("id"),
        typed_time.alias("time"),
        *(fields[name].alias(name) for name in TEXT_FIELDS),
    )


def parse_records(df: DataFrame, raw_json: Column, is_report: Column) -> DataFrame:
    """Parse `raw_json` and append the fields of `build_typed_record` as columns."""
    parsed_df = df.withColumns({"_text": raw_json, "_is_report": is_report})
    for name, expr in _build_parsing_steps().items():
        parsed_df = parsed_df.withColumn(name, evaluate_once(expr))
    return parsed_df.select(*df.columns, "_record.*")


@cache
def _build_parsing_steps() -> dict[str, Column]:
    """Build the steps from ``_text`` to ``_record``: a regex fast path, then a JSON fallback. Cached for all readers."""
    raw_json = F.col("_text")
    is_report = F.col("_is_report")
    replacement = _VALUE_DELIMITER.join(
        f"${index + 1}" for index in range(len(_FIELDS))
    )
    captured_fields = {
        name: F.nullif(F.get("_values", index), F.lit(""))
        for index, name in enumerate(_FIELDS)
    }
    fast_path_record = F.struct(
        F.lit(VALID).alias("outcome"),
        captured_fields["id"].cast("bigint").alias("id"),
        F.when(is_report, captured_fields["opening"])
        .otherwise(captured_fields["when"])
        .cast("bigint")
        .alias("time"),
        *(
            F.substr(captured_fields[name], F.lit(2)).alias(name)
            for name in TEXT_FIELDS
        ),
    )
    fallback_record = let(
        parse_object(quote_values(raw_json), _RECORD_TYPE),
        lambda fields: build_typed_record(
            raw_json,
            fields,
            F.when(is_report, fields["opening"]).otherwise(fields["when"]),
        ),
    )
    return {
        "_captured": F.regexp_replace(raw_json, _SIMPLE_RECORD_PATTERN, replacement),
        "_values": F.when(
            F.col("_captured") != raw_json, F.split("_captured", _VALUE_DELIMITER)
        ),
        "_plain": F.when(F.isnotnull("_values"), fast_path_record),
        "_record": F.coalesce("_plain", fallback_record),
    }


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate ``raw_line`` as the record type determined by ``file_name``."""
    file_name = F.col("file_name")
    parsed_df = parse_records(lines_df, F.col("raw_line"), file_name == REPORT_FILE)
    outcome = F.when(file_name.isin(*TRACKER_FILES), F.col("outcome")).otherwise(
        UNKNOWN_FILE
    )
    return parsed_df.withColumn("outcome", outcome)


def valid_reports(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid report records as a report table, with `passthrough_cols` first."""
    valid_df = parsed_df.filter(
        (F.col("file_name") == REPORT_FILE) & (F.col("outcome") == VALID)
    )
    return valid_df.select(
        *passthrough_cols, "id", F.col("time").alias("opening"), *REPORT_TEXT_FIELDS
    )


def valid_history(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid records from all change logs as one history table, with `passthrough_cols` first."""
    valid_df = parsed_df.filter(
        F.col("file_name").isin(*LOG_FILES) & (F.col("outcome") == VALID)
    )
    attr = F.substring_index("file_name", ".", 1)
    return valid_df.select(
        *passthrough_cols,
        "id",
        attr.alias("attr"),
        F.col("time").alias("changed_at"),
        *LOG_TEXT_FIELDS,
    )


def rejected(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the invalid, non-blank records with their file name and rejection reason."""
    return parsed_df.filter(~F.col("outcome").isin(VALID, BLANK)).select(
        *passthrough_cols, "file_name", "outcome", "raw_line"
    )
