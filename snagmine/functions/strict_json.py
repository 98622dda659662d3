"""Strict JSON parsing that accepts exactly one object.

By default ``from_json`` ignores trailing content after the first value, allows single quotes and NaN, and
rewrites an unquoted ``3.10`` as ``3.1``. That is too permissive for a loader that must validate records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from snagmine.functions.arrays import let, prefix_scan

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SENTINEL_FIELD = "_seal"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_CONTAINER = rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING})*+[\]}}]'
_SHALLOW_CONTAINER = rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING}|{_FLAT_CONTAINER})*+[\]}}]'
# A value nested at most two levels deep matches as one token. Only deeper values need bracket counting.
_TOKEN = rf'(?:[^\[\]{{}}",:]++|{_STRING}|{_SHALLOW_CONTAINER})++|[\[\]{{}},:]'
# Like _TOKEN, but an array is split into tokens unless it is inside an object.
_LIST_TOKEN = (
    rf'(?:[^\[\]{{}}",:]++|{_STRING}|(?=\{{){_SHALLOW_CONTAINER})++|[\[\]{{}},:]'
)
# These control characters never appear raw in valid JSON, so they can mark top-level and second-level split points.
_CUT, _INNER_CUT = "\x01", "\x02"
_WHITESPACE = " \t\r\n"
# Matches the possible start of a value that Spark would reformat.
_NEEDS_QUOTING = r":\s*+(?:[\[{]|-0|-?\d++[.eE])"


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def object_schema(fields: str) -> str:
    """Build the schema for parsing an object from its DDL field list, adding the sentinel field."""
    return f"struct<{fields}, {SENTINEL_FIELD} string>"


def parse_object(text: Column, schema: str = "map<string, string>") -> Column:
    """Parse text as a map or an `object_schema` struct. Return null unless it is exactly one JSON object.

    The text is parsed as the first of two array elements. The second is a sentinel holding the text's hash,
    which the parser reaches only if the text is one complete value.
    """

    def parse(json_text: Column) -> Column:
        wrapped = F.concat(
            F.lit("["),
            json_text,
            F.lit(f',{{"{SENTINEL_FIELD}":"'),
            _seal(json_text),
            F.lit('"}]'),
        )
        elements = F.from_json(wrapped, f"array<{schema}>", STANDARD_JSON)
        return let(
            elements,
            lambda parsed: F.when(
                F.get(parsed, 1)[SENTINEL_FIELD] == _seal(json_text), F.get(parsed, 0)
            ),
        )

    return let(text, parse)


def is_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object."""
    return parse_object(text, f"struct<{SENTINEL_FIELD} string>").isNotNull()


def _strip_brackets(container: Column) -> Column:
    return let(
        F.btrim(container, F.lit(_WHITESPACE)),
        lambda text: F.substring(text, 2, F.length(text) - 2),
    )


def _mark_delimiters(container: Column, token_pattern: str, *markers: str) -> Column:
    """Strip a valid container's outer brackets and replace each comma or colon with its depth's marker, if any."""

    def mark_token(token: Column, depth: Column) -> Column:
        return F.coalesce(
            F.when(token.isin(",", ":"), F.get(F.lit(list(markers)), depth)), token
        )

    def mark_and_join(tokens: Column) -> Column:
        deltas = F.transform(
            tokens,
            lambda token: token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int"),
        )
        return F.array_join(
            F.zip_with(tokens, prefix_scan(deltas, lambda a, b: a + b), mark_token), ""
        )

    return let(
        F.regexp_extract_all(_strip_brackets(container), F.lit(token_pattern), 0),
        mark_and_join,
    )


def _split_on_marker(text: Column, marker: str) -> Column:
    return F.array_remove(
        F.transform(
            F.split(text, marker), lambda part: F.btrim(part, F.lit(_WHITESPACE))
        ),
        "",
    )


def raw_parts(container: Column) -> Column:
    """Return the raw text of a valid array's elements, or of a valid object's alternating keys and values."""
    return _split_on_marker(_mark_delimiters(container, _TOKEN, _CUT), _CUT)


def raw_array_elements(text: Column, key: Column) -> Column:
    """Return the raw elements of the last value for `key` in a valid object, or null if it is not an array.

    A single scan of the text finds both the array and its elements.
    """

    def matches_key(parts: Column, index: Column) -> Column:
        return (
            F.from_json(
                F.concat(F.lit("["), F.get(parts, index - 1), F.lit("]")),
                "array<string>",
            )[0]
            == key
        )

    def get_last_value(parts: Column) -> Column:
        return F.try_element_at(
            F.filter(parts, lambda _, i: (i % 2 == 1) & matches_key(parts, i)),
            F.lit(-1),
        )

    value = let(
        _split_on_marker(_mark_delimiters(text, _LIST_TOKEN, _CUT, _INNER_CUT), _CUT),
        get_last_value,
    )
    return let(
        value,
        lambda raw: F.when(
            raw.startswith("["), _split_on_marker(_strip_brackets(raw), _INNER_CUT)
        ),
    )


def quote_values(text: Column) -> Column:
    """Quote an object's raw non-null values so Spark does not reformat them. Any other text is unchanged.

    Parsing the result preserves the trailing zero of version 3.10 and the original formatting of nested values.
    """

    def quote_part(part: Column, index: Column) -> Column:
        json_array = F.to_json(F.array(part))
        skip_quoting = part.startswith('"') | (part == "null")
        sep = F.when(index % 2 == 1, ":").when(index > 0, ",").otherwise("")
        return F.concat(
            sep,
            F.when(skip_quoting, part).otherwise(
                F.substring(json_array, 2, F.length(json_array) - 2)
            ),
        )

    quoted = F.concat(
        F.lit("{"),
        F.array_join(F.transform(raw_parts(text), quote_part), ""),
        F.lit("}"),
    )
    return F.when(text.rlike(_NEEDS_QUOTING) & is_object(text), quoted).otherwise(text)


def as_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint. Return null for any other text."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
