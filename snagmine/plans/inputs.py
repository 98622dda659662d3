"""Shared inputs for every analysis: a tracker's tables and the dictionary of non-technical words."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from snagmine.operators.corpus import (
    build_resolved_term_counts,
    build_corpus,
    description_corpus,
)
from snagmine.operators.history import attach_attributes, resolved_reports
from snagmine.schemas import ATTRIBUTES
from snagmine.scratch import materialize
from snagmine.sources.dumps import read_tracker
from snagmine.sources.tables import read_table
from snagmine.sources.word_lists import WordFiles, read_word_list


@dataclass(frozen=True)
class Tracker:
    """A bug tracker's reports, change history and dictionary of non-technical words."""

    reports: DataFrame
    history: DataFrame
    dictionary: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> Self:
        """Read the Parquet tables ``bug_reports``, ``bug_history`` and ``dictionary_words``."""
        table_names = ("bug_reports", "bug_history", "dictionary_words")
        return cls(*(read_table(spark, tables_dir, name) for name in table_names))

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        input_dir: str,
        dictionary_file: WordFiles,
        attributes: Sequence[str] = ATTRIBUTES,
    ) -> Self:
        """Load a JSON Lines dump, keeping the change history of `attributes`. Any invalid line raises an error."""
        return cls(
            *read_tracker(spark, input_dir, attributes),
            read_word_list(spark, dictionary_file)
        )

    @property
    def spark(self) -> SparkSession:
        return self.reports.sparkSession

    def resolved_bugs(self, *attributes: str) -> DataFrame:
        """Return ``id`` and the initial values of `attributes` for each resolved bug."""
        return attach_attributes(
            resolved_reports(self.reports).select("id"), self.history, attributes
        )

    def corpus(self, *attributes: str) -> DataFrame:
        """Return ``id``, the initial values of `attributes`, and ``terms`` for each resolved bug."""
        return build_corpus(self.reports, self.history, self.dictionary, attributes)

    def stored_corpus(self, *attributes: str) -> DataFrame:
        """Materialize `corpus` so that repeated reads do not recompute it."""
        return materialize(self.corpus(*attributes))

    def bags(self) -> DataFrame:
        """Return bag-of-words counts ``(id, term, tf)``, one row per resolved bug and distinct term."""
        return build_resolved_term_counts(self.reports, self.history, self.dictionary)

    def descriptions(self, reports: DataFrame) -> DataFrame:
        """Return ``(id, terms)`` from the first description of each bug in `reports`."""
        return description_corpus(reports, self.history, self.dictionary)
