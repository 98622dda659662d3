"""Incrementally update a persisted tracker, its vocabulary and its clusters from new dumps.

Every step is idempotent: reapplying a dump, including after an interrupted run, produces the same tables.
"""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine import schemas
from snagmine.operators import kmeans, scores
from snagmine.operators.clusters import cluster_report
from snagmine.operators.lookup import lookup_join
from snagmine.operators.merge import find_new_history_rows, upsert_reports
from snagmine.operators.patterns import frequent_terms
from snagmine.operators.vocabulary import build_vocabulary, extend_vocabulary
from snagmine.parallel import run_in_parallel
from snagmine.plans.clustering import SCORED_ATTRIBUTES, score_bugs
from snagmine.plans.ingest import materialize_records
from snagmine.plans.inputs import Tracker
from snagmine.scratch import materialize
from snagmine.sources.records import VALID, parse_lines, valid_history, valid_reports
from snagmine.sources.stored import VersionedTable
from snagmine.sources.tables import read_output, write_output

VOCABULARY_SCHEMA = "term string, term_id int, n bigint, n_bugs bigint"
ASSIGNMENTS_SCHEMA = "id bigint, x double, y double, n_uncoded int, cluster_id int"


class TrackerStore:
    """The versioned ``reports``, ``history`` and ``vocabulary`` tables under one directory."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.reports = VersionedTable(
            spark, f"{store_dir}/reports", schemas.REPORTS_SCHEMA
        )
        self.history = VersionedTable(
            spark, f"{store_dir}/history", schemas.HISTORY_SCHEMA
        )
        self.vocabulary = VersionedTable(
            spark, f"{store_dir}/vocabulary", VOCABULARY_SCHEMA
        )

    def seed(self, tracker: Tracker) -> Self:
        """Initialize any missing tables from `tracker`."""
        steps = [lambda: self.seed_tables(tracker)]
        if not self.vocabulary.exists():
            steps.append(lambda: self.vocabulary.seed(build_vocabulary(tracker.bags())))
        run_in_parallel(tracker.spark, *steps)
        return self

    def seed_tables(self, tracker: Tracker) -> Self:
        """Initialize ``reports`` and ``history`` if they are missing, without building the vocabulary."""
        run_in_parallel(
            tracker.spark,
            lambda: self.reports.seed(tracker.reports),
            lambda: self.history.seed(tracker.history),
        )
        return self

    def obsolete_folders(self) -> list[str]:
        """Return the paths of superseded versions of the three tables, which can be deleted."""
        return [
            path
            for table in (self.reports, self.history, self.vocabulary)
            for path in table.obsolete_folders()
        ]

    def tracker(self, dictionary: DataFrame) -> Tracker:
        """Return a `Tracker` over the current table versions."""
        return Tracker(self.reports.read(), self.history.read(), dictionary)

    def merge_reports(self, parsed_records: DataFrame) -> DataFrame:
        """Upsert a dump's valid reports. Returns every report with its merge ``outcome``."""
        merged = upsert_reports(
            self.reports.read(), valid_reports(parsed_records, "line_id")
        )
        self.reports.replace(merged)
        return merged

    def merge_history(self, parsed_records: DataFrame) -> DataFrame:
        """Append and return the dump's history records that are not already stored."""
        return self.history.append(
            find_new_history_rows(self.history.read(), valid_history(parsed_records))
        )

    def recount_vocabulary(self, dictionary: DataFrame) -> DataFrame:
        """Update the vocabulary from the stored bugs. Returns ``(term, term_id, n_before, n_after)``."""
        extended = extend_vocabulary(
            self.vocabulary.read(), self.tracker(dictionary).bags()
        )
        self.vocabulary.replace(extended)
        return extended.select(
            "term", "term_id", "n_before", F.col("n").alias("n_after")
        )

    def merge_dump(self, lines: DataFrame) -> DataFrame:
        """Merge a dump's ``(line_id, file_name, raw_line)`` rows and return each distinct ``id`` in its valid records."""
        parsed_records = materialize_records(parse_lines(lines))
        run_in_parallel(
            lines.sparkSession,
            lambda: self.merge_reports(parsed_records),
            lambda: self.merge_history(parsed_records),
        )
        return parsed_records.filter(F.col("outcome") == VALID).select("id").distinct()

    def apply_dump(self, lines: DataFrame, dictionary: DataFrame) -> DataFrame:
        """Run `merge_dump`, then update and return the vocabulary."""
        self.merge_dump(lines)
        return self.recount_vocabulary(dictionary)


class ClusterStore:
    """Persisted deterministic clusters whose definitions stay fixed across tracker updates.

    ``codes``, ``frequent_terms`` and ``centres`` are written once. ``assignments`` and ``report`` are rewritten
    on each update.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self._spark, self._folder = spark, store_dir
        self.assignments = VersionedTable(
            spark, f"{store_dir}/assignments", ASSIGNMENTS_SCHEMA
        )

    def seed(self, tracker: Tracker) -> Self:
        """Cluster the tracker's resolved bugs unless assignments already exist. The assignments are written last."""
        if not self.assignments.exists():
            corpus, _ = run_in_parallel(
                self._spark,
                lambda: tracker.stored_corpus(*SCORED_ATTRIBUTES),
                lambda: write_output(
                    scores.category_codes(tracker.history), self._folder, "codes"
                ),
            )
            write_output(frequent_terms(corpus), self._folder, "frequent_terms")
            points = materialize(self._place(corpus))
            centres = kmeans.fit_deterministic(kmeans.build_weighted_points(points))
            centres.save(self._spark, self._folder)
            self.assignments.seed(centres.assign(points))
        return self

    def update(self, tracker: Tracker, changed_ids: DataFrame) -> DataFrame:
        """Rescore and reassign the bugs in `changed_ids`, and rewrite the report. Other bugs are not reprocessed.

        Returns the `ASSIGNMENTS_SCHEMA` columns and ``cluster_before`` for each currently or previously resolved
        bug, with a null assignment if it is no longer resolved. ``n_uncoded`` counts category values that appeared
        after the codes were saved and so contribute nothing to ``x``.
        """
        changed_ids = materialize(changed_ids)
        reports, history = (
            lookup_join(table, changed_ids, "id", "left_semi")
            for table in (tracker.reports, tracker.history)
        )
        corpus = Tracker(reports, history, tracker.dictionary).stored_corpus(
            *SCORED_ATTRIBUTES
        )
        reassigned = kmeans.Centres.load(self._spark, self._folder).assign(
            self._place(corpus)
        )

        previous = self.assignments.read()
        updated = self.assignments.replace(
            previous.join(changed_ids, "id", "left_anti").union(
                reassigned.select(*previous.columns)
            )
        )
        write_output(cluster_report(updated), self._folder, "report")
        return updated.join(
            previous.select("id", F.col("cluster_id").alias("cluster_before")),
            "id",
            "full",
        )

    def _place(self, corpus: DataFrame) -> DataFrame:
        codes_df, frequent_terms_df = (
            read_output(self._spark, self._folder, name)
            for name in ("codes", "frequent_terms")
        )
        column_pairs = zip(schemas.CATEGORY_ATTRIBUTES, scores.CODE_COLUMNS)
        n_uncoded = sum(
            (F.isnotnull(value_col) & F.isnull(code_col)).cast("int")
            for value_col, code_col in column_pairs
        )
        return score_bugs(corpus, codes_df, frequent_terms_df).select(
            "id", "x", "y", n_uncoded.alias("n_uncoded")
        )
