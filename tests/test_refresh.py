"""Test versioned tables and idempotent dump merges."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snagmine import cli, schemas
from snagmine.folders import is_committed
from snagmine.plans.inputs import Tracker
from snagmine.plans.refresh import ClusterStore, TrackerStore
from snagmine.scratch import create_local_df
from snagmine.sources.stored import VersionedTable
from snagmine.sources.tables import read_output, write_output
from tests.support import assert_rows, rows, temporary_settings

DUMP = [
    (1, "reports.json", '{"id": 3, "current_status": "NEW"}'),
    (2, "reports.json", '{"id": 3, "current_status": "RESOLVED"}'),
    (3, "reports.json", '{"id": 2, "current_status": "REOPENED"}'),
    (4, "reports.json", '{"id": 8, "current_status": "RESOLVED"}'),
    (5, "short_desc.json", '{"id": 8, "what": "zlib zlib abi"}'),
    (6, "short_desc.json", '{"id": 8, "what": "zlib zlib abi"}'),
]


def test_failed_write_is_not_committed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint").seed(spark.range(2))
    failing_df = spark.range(2, 100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="is not true"):
            write(failing_df)

    reopened_table = VersionedTable(spark, str(tmp_path), "id bigint").seed(
        spark.range(50)
    )
    reopened_table.append(spark.range(2, 3))
    assert reopened_table.version == 1
    assert rows(reopened_table.read()) == [(0,), (1,), (2,)]


def test_only_old_versions_from_the_same_run_are_removed(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    VersionedTable(spark, str(tmp_path), "id bigint").seed(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for _ in range(4):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert rows(VersionedTable(spark, str(tmp_path), "id bigint").read()) == [(4,)]
    assert sorted(
        int(path.name.split("-")[0]) for path in tmp_path.glob("*-snapshot-*")
    ) == [0, 3, 4]
    assert (tmp_path / "notes.txt").exists()


def test_obsolete_versions_from_earlier_runs_are_listed_and_not_read(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(spark, str(tmp_path), "id bigint")

    (tmp_path / "0-notes").mkdir()
    assert open_table().seed(spark.range(1)).obsolete_folders() == []
    for run in range(1, 4):
        open_table().replace(spark.range(run, run + 1))
    open_table().append(spark.range(1))
    obsolete_folders = open_table().obsolete_folders()
    assert [int(Path(folder).name.split("-")[0]) for folder in obsolete_folders] == [
        0,
        1,
        2,
    ]
    assert not any(
        folder in file
        for folder in obsolete_folders
        for file in open_table().read().inputFiles()
    )
    assert rows(open_table().read()) == [(0,), (3,)]


def test_cli_lists_obsolete_folders_without_deleting_them(spark, tmp_path, capsys):
    for _ in range(2):
        TrackerStore(spark, str(tmp_path)).reports.replace(
            create_local_df(spark, [], schemas.REPORTS_SCHEMA)
        )
    cli.main(["obsolete", "--output", str(tmp_path)])
    assert capsys.readouterr().out.split() == [
        str(min((tmp_path / "reports").iterdir()))
    ]


def test_apply_dump_preserves_term_indices_and_is_idempotent(
    spark, small_tables, tmp_path
):
    tracker = Tracker.from_tables(spark, small_tables)
    dump_df = create_local_df(spark, DUMP, schemas.DUMP_LINES_SCHEMA)

    def run_refresh() -> tuple:
        store = TrackerStore(spark, str(tmp_path)).seed(tracker)
        term_counts_df = store.apply_dump(dump_df, tracker.dictionary)
        return term_counts_df, [
            rows(table.read())
            for table in (store.reports, store.history, store.vocabulary)
        ]

    term_counts_df, table_rows = run_refresh()
    assert_rows(
        term_counts_df,
        [
            ("npe", 0, 5, 5),
            ("lsp", 1, 3, 2),
            ("gfx", 2, 2, 3),
            ("classpath", 3, 1, 0),
            ("invalid", 4, 1, 1),
            ("leak", 5, 1, 2),
            ("wontfix", 6, 1, 0),
            ("zlib", 7, 0, 2),
            ("abi", 8, 0, 1),
        ],
    )
    assert run_refresh()[1] == table_rows


def test_writes_are_committed_without_hadoop_success_marker(spark, tmp_path):
    marker_conf_key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(marker_conf_key, "true")
    with temporary_settings(spark, {marker_conf_key: "false"}):
        VersionedTable(spark, f"{tmp_path}/table", "id bigint").append(spark.range(5))
        write_output(spark.range(1), str(tmp_path), "model")
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert VersionedTable(spark, f"{tmp_path}/table", "id bigint").read().count() == 5
    assert is_committed(spark, f"{tmp_path}/model")


def test_refresh_reassigns_bugs_to_fixed_centroids_and_is_idempotent(
    spark, small_tables, tmp_path
):
    tracker = Tracker.from_tables(spark, small_tables)
    dump_df = create_local_df(
        spark,
        [*DUMP, (7, "product.json", '{"id": 8, "what": "newer"}')],
        schemas.DUMP_LINES_SCHEMA,
    )

    def run_refresh() -> list[tuple]:
        store = TrackerStore(spark, str(tmp_path)).seed_tables(tracker)
        cluster_store = ClusterStore(spark, str(tmp_path)).seed(tracker)
        affected_bugs_df = store.merge_dump(dump_df)
        return rows(
            cluster_store.update(store.tracker(tracker.dictionary), affected_bugs_df)
        )

    # Each of the five resolved bugs is a centroid, numbered in farthest-first order: bugs 6, 1, 2, 7 and 4.
    expected = [
        (1, 3, 250, 0, 1, 1),
        (2, None, None, None, None, 2),
        (3, 1, 210, 0, 1, None),
        (4, 4, 110, 0, 4, 4),
        (6, 0, 0, 0, 0, 0),
        (7, 2, 30, 0, 3, 3),
        (8, 0, 0, 1, 0, None),
    ]
    assert run_refresh() == expected
    assert rows(read_output(spark, str(tmp_path), "report").select("id")) == [
        (1,),
        (3,),
        (6,),
        (8,),
    ]
    assert run_refresh() == [(*row[:5], row[4]) for row in expected if row[0] != 2]
