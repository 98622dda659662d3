"""Find and rewrite spans of a text with built-in functions only, in time that stays near its length.

A span is a struct with ``start`` and ``end``, in code points from 0 with the end excluded.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from snagmine.functions.arrays import let, prefix_scan

UTF32_BYTES = 4
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot match nothing, as spans with their ``value``."""

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            values,
            prefix_scan(strides, lambda a, b: a + b),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """`text` with each of one or more spans replaced. Their first field must be ``start``.

    `replacement` gets a span and the number of its characters that no earlier span covers. If that is none, the span
    is skipped. The text is cut in UTF-32, where finding a place does not take a scan from the start.
    """

    def splice(wide: Column, ordered: Column, reaches: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = F.substring(
                wide,
                UTF32_BYTES * start + 1,
                UTF32_BYTES * F.greatest(end - start, F.lit(0)),
            )
            return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), part), "UTF-32")

        def up_to_end(span: Column, i: Column) -> Column:
            covered = F.coalesce(F.get(reaches, i - 1), F.lit(0))
            width = span["end"] - F.greatest(span["start"], covered)
            return F.when(
                width > 0,
                F.concat(between(covered, span["start"]), replacement(span, width)),
            )

        rest = between(F.array_max(reaches), F.length(text))
        return F.concat(F.array_join(F.transform(ordered, up_to_end), ""), rest)

    def in_order(wide: Column, ordered: Column) -> Column:
        return let(
            prefix_scan(ordered["end"], F.greatest),
            lambda reaches: splice(wide, ordered, reaches),
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda wide: let(F.sort_array(spans), lambda ordered: in_order(wide, ordered)),
    )
