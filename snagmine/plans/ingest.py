"""Ingest raw dumps and exports into typed tables, quarantining malformed input."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.operators.corpus import build_corpus
from snagmine.scratch import materialize
from snagmine.sources import records
from snagmine.sources.dumps import infer_report_schema, infer_reports, read_lines
from snagmine.sources.exports import validate_exports, read_export_files
from snagmine.sources.records import REPORT_FILE, TRACKER_FILES
from snagmine.sources.tables import write_output
from snagmine.sources.word_lists import WordFiles, read_word_list

log = logging.getLogger(__name__)


def build_corpus_from_records(
    parsed_records: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return ``(id, terms)`` for each bug marked as resolved in any valid report record."""
    reports = (
        records.valid_reports(parsed_records).select("id", "current_status").distinct()
    )
    return build_corpus(reports, records.valid_history(parsed_records), dictionary)


def materialize_records(parsed_records: DataFrame) -> DataFrame:
    """Materialize parsed records for reuse, setting ``raw_line`` to null for valid records."""
    return materialize(
        parsed_records.withColumn(
            "raw_line", F.when(F.col("outcome") != records.VALID, F.col("raw_line"))
        )
    )


@dataclass(frozen=True)
class IngestBatch:
    """The parsed records of a dump or a set of exports, ready to be written to `output_dir`.

    `origin` lists the lineage columns that identify each record's source.
    """

    checked: DataFrame
    output_dir: str
    origin: tuple[str, ...] = ()

    def write_quarantine(self) -> DataFrame:
        return write_output(
            records.rejected(self.checked, *self.origin), self.output_dir, "quarantine"
        )

    def write_reports(self) -> DataFrame:
        return write_output(
            records.valid_reports(self.checked, *self.origin),
            self.output_dir,
            "reports",
        )

    def write_history(self) -> DataFrame:
        return write_output(
            records.valid_history(self.checked, *self.origin),
            self.output_dir,
            "history",
        )

    def write_corpus(self, dictionary_file: WordFiles) -> DataFrame:
        """Write ``(id, terms, n_terms)`` for the resolved bugs and log the row count."""
        corpus = build_corpus_from_records(
            self.checked, read_word_list(self.checked.sparkSession, dictionary_file)
        )
        saved_corpus = write_output(
            corpus.withColumn("n_terms", F.size("terms")), self.output_dir, "corpus"
        )
        log.info("The corpus has %d bugs", saved_corpus.count())
        return saved_corpus


def receive_dump(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str,
    files: Sequence[str] = TRACKER_FILES,
) -> IngestBatch:
    """Parse `files` from a JSON Lines dump and write invalid, non-blank lines to ``quarantine``."""
    lines = read_lines(spark, dump_dir, files).drop("line_id")
    batch = IngestBatch(materialize_records(records.parse_lines(lines)), output_dir)
    batch.write_quarantine()
    return batch


def receive_exports(
    spark: SparkSession,
    exports_dir: str,
    output_dir: str,
    files: Sequence[str] = TRACKER_FILES,
) -> IngestBatch:
    """Parse the exports of `files` and write unreadable files and invalid records to ``quarantine``."""
    exports = read_export_files(spark, exports_dir, files)
    batch = IngestBatch(
        materialize_records(validate_exports(exports)), output_dir, ("export_id",)
    )
    batch.write_quarantine()
    return batch


def infer_reports_schema(
    spark: SparkSession, dump_dir: str
) -> tuple[DataFrame, str | None]:
    """Read a dump's reports using schema inference. Returns the reports and the inferred schema."""
    lines = read_lines(spark, dump_dir, [REPORT_FILE])
    schema = infer_report_schema(lines)
    log.info("The report lines have the schema %s", schema)
    return infer_reports(lines), schema
