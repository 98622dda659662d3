"""Expressions for array columns."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in a single call, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    Spark re-evaluates an expression inside a lambda for every element, which makes processing a long
    array quadratic.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator.

    Spark inlines a projection into each downstream filter that uses it, but does not inline a generator,
    so an expensive expression selected this way is computed only once.
    """
    return F.explode(F.array(value))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a numeric array, starting from 0. The stride doubles on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(arr: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        )

    return let(values, scan)


def collect_sorted_list(value: Column, *order_by: Column) -> Column:
    """Aggregate a group's non-null values into an array sorted by `order_by`."""
    sort_keys = [key.alias(f"key_{index}") for index, key in enumerate(order_by)]
    entry = F.when(value.isNotNull(), F.struct(*sort_keys, value.alias("value")))
    return F.sort_array(F.collect_list(entry))["value"]


def term_counts(terms: Column) -> Column:
    """Count each distinct element of an array, returning ``(term, tf)`` structs in no particular order."""

    def count_runs(sorted_terms: Column) -> Column:
        boundaries = F.transform(
            sorted_terms,
            lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i + 1),
        )
        return let(
            F.array_compact(boundaries),
            lambda run_ends: F.transform(
                run_ends,
                lambda end, i: F.struct(
                    F.element_at(sorted_terms, end).alias("term"),
                    (end - F.coalesce(F.get(run_ends, i - 1), F.lit(0)))
                    .cast("bigint")
                    .alias("tf"),
                ),
            ),
        )

    def count_terms(arr: Column) -> Column:
        ones = F.array_repeat(F.lit(1).cast("bigint"), F.size(arr))
        unit_counts = F.arrays_zip(arr.alias("term"), ones.alias("tf"))
        has_duplicates = F.size(F.array_distinct(arr)) < F.size(arr)
        return F.when(has_duplicates, let(F.sort_array(arr), count_runs)).otherwise(
            unit_counts
        )

    return let(terms, count_terms)


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def sum_of_squares(counts: Column) -> Column:
    """Return the squared L2 norm of an integer vector."""
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x * x)


def count_vector(terms: Column) -> Column:
    """Return `term_counts` with the vector's squared L2 norm added to every entry as ``norm2``."""

    def with_norm(counts: Column) -> Column:
        return let(
            sum_of_squares(counts["tf"]),
            lambda norm2: F.transform(
                counts, lambda entry: entry.withField("norm2", norm2)
            ),
        )

    return let(term_counts(terms), with_norm)
