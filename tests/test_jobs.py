"""End-to-end tests for the jobs, from input files to output tables."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from snagmine import cli, schemas
from snagmine.plans import clustering, matching, topics
from snagmine.queries import points_sql, text_sql, topics_sql
from snagmine.sources.tables import read_output
from snagmine.streaming import intake
from snagmine.streaming.source import read_topic_stream
from tests.support import (
    assert_rows,
    assert_clusters_converged,
    rows,
    run_sql,
    squared_distances,
    write_parquet,
)
from tests.test_bayes import reference_prediction
from tests.trackers import SMALL_TRACKER, make_messy_tracker, write_dump


def send(topic_dir: Path, offset: int, description: str) -> str:
    topic_dir.mkdir(exist_ok=True)
    message = (
        offset,
        0,
        "bugs",
        None,
        None,
        f'{{"id": {offset}, "what": "{description}"}}',
    )
    write_parquet(topic_dir / f"{offset}.parquet", [message], schemas.MESSAGES_SCHEMA)
    return str(topic_dir)


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory, output):
    dump_dir, dictionary_path = write_dump(
        tmp_path_factory.mktemp("input"), make_messy_tracker()
    )
    return clustering.cluster_resolved_bugs(spark, dump_dir, dictionary_path, output)


def test_points_equal_rule_points_plus_topic_term_score(
    spark, run, output, messy_tables
):
    topic_terms = {
        term
        for (term,) in rows(read_output(spark, output, "topic_terms").select("term"))
    }
    terms_by_bug = dict(rows(run_sql(text_sql.BUG_CORPUS, messy_tables)))
    rule_points = rows(run_sql(points_sql.RULE_POINTS, messy_tables))
    expected = [
        (bug_id, x, y + 10 * sum(term in topic_terms for term in terms_by_bug[bug_id]))
        for bug_id, x, y in rule_points
    ]
    assert_rows(run.bugs().select("id", "x", "y"), expected)


def test_clusters_converge_and_report_excludes_singletons(spark, run, output):
    bugs = rows(run.bugs())
    assert_clusters_converged(
        [bug[1:3] for bug in bugs], [bug[3] for bug in bugs], [bug[4:6] for bug in bugs]
    )
    cluster_sizes = Counter(bug[3] for bug in bugs)
    assert 20 <= len(cluster_sizes) <= 25
    assert all(bug[6] == (cluster_sizes[bug[3]] > 1) for bug in bugs)
    report_df = read_output(spark, output, "report").select(
        "id", "x", "y", "cluster_id"
    )
    assert_rows(report_df, [bug[:4] for bug in bugs if bug[6]])


def test_summary_matches_saved_points_and_centroids(spark, run, output, messy_tables):
    ((n_docs, _, alpha, beta),) = rows(run_sql(topics_sql.CORPUS_PRIORS, messy_tables))
    points = rows(read_output(spark, output, "assignments").select("x", "y"))
    centroids = rows(read_output(spark, output, "centres").drop("cluster_id"))
    assert_rows(
        run.summary,
        [(n_docs, alpha, beta, squared_distances(points, centroids).min(axis=1).sum())],
    )


def test_cross_validation_matches_reference_predictions_and_accuracy(run, tmp_path):
    terms_by_bug = dict(rows(run.corpus.select("id", "terms")))
    bugs = rows(matching.evaluate_matching(run, str(tmp_path)))
    assert [bug[:4] for bug in bugs] == [bug[:4] for bug in rows(run.bugs())]
    train_by_fold = {
        fold: [
            (bug[0], bug[3], terms_by_bug[bug[0]]) for bug in bugs if bug[0] % 5 != fold
        ]
        for fold in range(5)
    }
    for bug_id, *_, fold, predicted, _, _ in bugs[::5]:
        assert (fold, predicted) == (
            bug_id % 5,
            reference_prediction(train_by_fold[bug_id % 5], terms_by_bug[bug_id], 1.0)[
                1
            ],
        )
    cluster_sizes = {
        fold: Counter(cluster_id for _, cluster_id, _ in train_rows)
        for fold, train_rows in train_by_fold.items()
    }
    n_baseline_correct = sum(
        bug[3] == max(sorted(cluster_sizes[bug[4]]), key=cluster_sizes[bug[4]].get)
        for bug in bugs
    )
    n_correct = sum(bug[3] == bug[5] for bug in bugs)
    assert all(
        bug[6:]
        == pytest.approx((n_correct / len(bugs), n_baseline_correct / len(bugs)))
        for bug in bugs
    )


def test_cluster_count_increases_until_cost_is_below_threshold(spark, tmp_path):
    dump_dir, dictionary_path = write_dump(tmp_path, SMALL_TRACKER)
    sweep_run = clustering.cluster_resolved_bugs(
        spark, dump_dir, dictionary_path, f"{tmp_path}/out", k=1, max_k=16
    )
    bugs = rows(sweep_run.bugs_with_errors())
    points = np.array([bug[1:3] for bug in bugs])
    assert len({bug[3] for bug in bugs}) == 5
    assert all(
        bug[7] == 6 and bug[8] == pytest.approx([5 * points.var(axis=0).sum(), 0])
        for bug in bugs
    )


def test_single_topic_ranks_terms_by_total_weight(spark, tmp_path):
    topic_terms_df = topics.discover_topics(
        spark, *write_dump(tmp_path, SMALL_TRACKER), f"{tmp_path}/out", n_topics=1
    )
    top_terms = [
        (0, 1, "wontfix", 10_000),
        (0, 2, "lsp", 3000),
        (0, 3, "npe", 2010),
        (0, 4, "classpath", 1100),
    ]
    assert topic_terms_df.count() == 7
    assert_rows(
        topic_terms_df.filter("term_rank <= 4"),
        [(*row, (n + 200 / 7) / (18_110 + 200)) for *row, n in top_terms],
    )


def test_matching_reuses_saved_classifier_on_restart(spark, tmp_path):
    dump_dir, dictionary_path = write_dump(tmp_path, SMALL_TRACKER)

    def run_matching(
        input_dir: str, offset: int, description: str
    ) -> matching.MatchingRun:
        messages = read_topic_stream(spark, send(tmp_path / "log", offset, description))
        matching_run = matching.match_new_bugs(
            spark, input_dir, dictionary_path, messages, f"{tmp_path}/out"
        )
        matching_run.query.awaitTermination()
        return matching_run

    run_matching(dump_dir, 1, "classpath wontfix")
    restarted_run = run_matching("not read again", 2, "GFX leak, leak")
    cluster_by_bug = dict(
        rows(
            read_output(spark, f"{tmp_path}/out", "assignments").select(
                "id", "cluster_id"
            )
        )
    )
    assert rows(restarted_run.matches()) == [
        (0, 1, 1, 2, cluster_by_bug[2]),
        (0, 2, 2, 3, cluster_by_bug[4]),
    ]
    assert rows(restarted_run.ledger.result()) == [(0, 1, 3, 2, 0)]


def test_no_resolved_bugs_yields_zero_cost_and_no_match(spark, tmp_path):
    messages = read_topic_stream(spark, send(tmp_path / "log", 1, "npe"))
    matching_run = matching.match_new_bugs(
        spark, *write_dump(tmp_path, {}), messages, f"{tmp_path}/out"
    )
    matching_run.query.awaitTermination()
    assert rows(read_output(spark, f"{tmp_path}/out", "summary")) == [
        (0, 11.0, None, 0.0)
    ]
    assert rows(matching_run.matches()) == [(0, 1, 1, 0, None)]


def test_cli_load_overwrites_previous_output(spark, tmp_path):
    dump_dir, dictionary_path = write_dump(tmp_path, SMALL_TRACKER)
    (tmp_path / "stop.txt").write_text("npe\r\nlsp")
    for dictionary_paths in (
        [dictionary_path],
        [dictionary_path, f"{tmp_path}/stop.txt"],
    ):
        cli.main(
            [
                "load",
                "--input",
                dump_dir,
                "--output",
                str(tmp_path),
                "--dictionary",
                *dictionary_paths,
            ]
        )
    term_counts_df = read_output(spark, str(tmp_path), "corpus").select("id", "n_terms")
    assert rows(term_counts_df) == [(1, 0), (2, 2), (4, 2), (6, 0), (7, 2)]


def test_cli_watch_records_consumed_offsets(spark, tmp_path):
    _, dictionary_path = write_dump(tmp_path, SMALL_TRACKER)
    source = send(tmp_path / "log", 4, "NPE in the editor")
    cli.main(
        [
            "watch",
            "--source",
            source,
            "--dictionary",
            dictionary_path,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert rows(
        intake.build_offset_ledger_table(spark, f"{tmp_path}/out/offsets").result()
    ) == [(0, 4, 5, 1, 0)]


@pytest.mark.usefixtures("spark")
def test_cli_runs_named_query(small_tables, capsys):
    cli.main(["query", "top_technical_terms", "--tables", small_tables])
    assert "|1|npe|5|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.usefixtures("spark")
def test_cli_validates_and_merges_dump_into_new_store(tmp_path, capsys):
    dump_dir, dictionary_path = write_dump(tmp_path, SMALL_TRACKER)
    cli.main(["validate", "--input", dump_dir])
    cli.main(
        [
            "refresh",
            "--input",
            dump_dir,
            "--dictionary",
            dictionary_path,
            "--output",
            f"{tmp_path}/store",
            "--assign",
        ]
    )
    stdout_lines = capsys.readouterr().out.replace(" ", "").splitlines()
    assert "|reports.json|valid|7|7|" in stdout_lines
    assert "|7|7|" in stdout_lines
    assert (tmp_path / "store" / "report").exists()


def test_cli_archives_topic(spark, tmp_path):
    source = send(tmp_path / "log", 4, "npe")
    cli.main(
        [
            "archive",
            "--source",
            source,
            "--output",
            f"{tmp_path}/out",
            "--checkpoint",
            f"{tmp_path}/state",
        ]
    )
    assert rows(intake.read_archive(spark, f"{tmp_path}/out").select("msg_offset")) == [
        (4,)
    ]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("command", ["discover", "cluster"])
def test_cli_reports_missing_dump_files(tmp_path, command):
    with pytest.raises(SystemExit, match="lacks assigned_to.json"):
        cli.main(
            [
                command,
                "--input",
                str(tmp_path),
                "--dictionary",
                "words.txt",
                "--output",
                f"{tmp_path}/out",
            ]
        )
