"""Registry of the named queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snagmine.queries import (
    arrivals,
    classes,
    clusters,
    patterns,
    points,
    similarity,
    terms,
    text,
    topics,
    tracker,
)

MODULES = (
    tracker,
    text,
    terms,
    patterns,
    topics,
    points,
    clusters,
    classes,
    similarity,
    arrivals,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
