"""Versioned Parquet tables that jobs upsert into or overwrite.

Plain Parquet does not support merge, and overwriting a table while reading from it loses data if the job fails.
Each change is therefore written to a new subfolder, which becomes visible only once it is marked as committed.
"""

import re
import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from snagmine.folders import (
    ManagedFolder,
    list_child_names,
    mark_committed,
    is_committed,
)
from snagmine.scratch import create_local_df
from snagmine.sources.tables import conform_to_schema

SNAPSHOT = "snapshot"
INCREMENT = "increment"

_PART_NAME_PATTERN = re.compile(rf"(\d+)-({SNAPSHOT}|{INCREMENT})-[0-9a-f]+")


@dataclass(frozen=True)
class _Part:
    """The subfolder for one table version, containing either its appended rows or a full snapshot."""

    version: int
    kind: str
    path: str
    own_folder: ManagedFolder | None = None


class VersionedTable:
    """A single-writer table consisting of its latest snapshot and all subsequent increments.

    An instance sees the table as of when it was opened, plus its own writes. Parts superseded by `replace` stay
    readable until the next `replace`, and are then deleted if this instance wrote them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._parts = self._current_parts()
        self._superseded: list[_Part] = []

    @property
    def version(self) -> int:
        """The number of commits since the table was seeded or created."""
        return self._parts[-1].version if self._parts else 0

    def exists(self) -> bool:
        return bool(self._parts)

    def read(self) -> DataFrame:
        """Return all rows of the current version."""
        return self._scan(self._parts)

    def seed(self, df: DataFrame) -> Self:
        """Write the initial snapshot. This is a no-op if the table already exists."""
        if not self.exists():
            self._parts = [self._write(df, SNAPSHOT, 0)]
        return self

    def append(self, df: DataFrame) -> DataFrame:
        """Atomically append `df` and return a scan of the appended rows."""
        self._parts.append(self._write(df, INCREMENT, self.version + 1))
        return self._scan(self._parts[-1:])

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`, which may be derived from this table."""
        snapshot = self._write(df, SNAPSHOT, self.version + 1)
        for part in self._superseded:
            if part.own_folder:
                part.own_folder.remove()
        self._superseded, self._parts = self._parts, [snapshot]
        return self.read()

    def obsolete_folders(self) -> list[str]:
        """List the subfolders older than the latest snapshot. They are no longer read, so their owner may delete them.

        A run never automatically deletes folders written by another run.
        """
        return [
            part.path
            for part in self._listed_parts()
            if self._parts and part.version < self._parts[0].version
        ]

    def _listed_parts(self) -> list[_Part]:
        matches = filter(
            None,
            map(
                _PART_NAME_PATTERN.fullmatch,
                list_child_names(self._spark, self._folder),
            ),
        )
        return [
            _Part(int(match[1]), match[2], f"{self._folder}/{match[0]}")
            for match in matches
        ]

    def _current_parts(self) -> list[_Part]:
        parts: list[_Part] = []
        for part in reversed(self._listed_parts()):
            if (not parts or part.version < parts[-1].version) and is_committed(
                self._spark, part.path
            ):
                parts.append(part)
                if part.kind == SNAPSHOT:
                    break
        return parts[::-1]

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(part.path for part in parts)
        )

    def _write(self, df: DataFrame, kind: str, version: int) -> _Part:
        folder = ManagedFolder(
            self._spark, f"{self._folder}/{version:012d}-{kind}-{uuid.uuid4().hex}"
        )
        conform_to_schema(df, self._schema).write.parquet(folder.path, mode="append")
        mark_committed(self._spark, folder.path)
        return _Part(version, kind, folder.path, folder)
