"""Tests for reading dumps, exports and word lists. All malformed input is synthetic."""

import random
from pathlib import Path

import pytest

from snagmine import schemas
from snagmine.plans import ingest
from snagmine.scratch import create_local_df
from snagmine.sources import dumps, records
from snagmine.sources.listing import list_empty_files
from snagmine.sources.tables import read_output
from snagmine.sources.word_lists import read_word_list
from tests.support import assert_rows, rows, temporary_settings
from tests.trackers import SMALL_TRACKER, write_dump

# Maps each input line to its expected (id, opening, reporter).
VALID_LINES = {
    ' {"reporter": "\\u00e9\\n", "id": 1} ': (1, None, "é\n"),
    '{"id": "-007", "opening": "12", "reporter": ""}': (-7, 12, ""),
    '{"id": 9223372036854775807, "opening": null}': (2**63 - 1, None, None),
    '{"id": 2, "reporter": 3.10}': (2, None, "3.10"),
    '{"id": 3, "reporter": 1e3, "Opening": "x"}': (3, None, "1e3"),
    '{"id": 4, "reporter": true, "votes": 1, "alias": null, "flags": []}': (
        4,
        None,
        "true",
    ),
    '{"id": 5, "reporter": {"a":[1]}}': (5, None, '{"a":[1]}'),
    '{"id": 6, "reporter": "\\"who\\": 1.50,"}': (6, None, '"who": 1.50,'),
    '{"id": 0, "id": 7}': (7, None, None),
}
INVALID_LINES = {
    "malformed": [
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"id": 2}',
        '{"id": 1},{"_seal": "0"}]',
        '[{"id": 1}]',
        "null",
        "{'id': 1}",
        '{"id": 01}',
        '{"id": 1, "reporter": NaN}',
        '{"id": 1, "reporter": 3.}',
    ],
    "bad_id": [
        "{}",
        '{"ID": 1}',
        '{"id": 1.0}',
        '{"id": "+1"}',
        '{"id": "1\\n"}',
        '{"id": 9223372036854775808}',
    ],
    "bad_time": [
        '{"id": 1, "opening": ""}',
        '{"id": 1, "opening": "１"}',
        '{"id": 1, "opening": 1e3}',
    ],
}
# Non-string JSON values in a text field, which must be preserved verbatim.
NON_STRING_VALUES = [
    '{"who":3.5}',
    '["a","{b"]',
    "[3.10, 1e3]",
    "-0",
    "1E+400",
    '{ "a" : [[[{"b": "\\u00e9\\"],:"}], {}], []],\t"a": null}',
]
ALL_LINES = [
    *VALID_LINES,
    "",
    " \t",
    *(line for lines in INVALID_LINES.values() for line in lines),
]


def write_files(directory: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def test_dump_ingestion_parses_valid_rows_and_quarantines_invalid_lines(
    spark, tmp_path
):
    files = {
        "reports.json": "\r\n".join(ALL_LINES),
        "cc.json/part-0": '{"id": 1, "when": "5", "what": "u2", "opening": "ignored"}\n{"id": 1, "when": "x"}\n',
        "keywords.json": '{"id": 1}\nnot json\n',
    }
    ingestion = ingest.receive_dump(
        spark, write_files(tmp_path / "dump", files), str(tmp_path / "out")
    )

    assert_rows(
        ingestion.write_reports().select("id", "opening", "reporter"),
        VALID_LINES.values(),
    )
    assert_rows(ingestion.write_history(), [(1, "cc", 5, "u2", None)])
    quarantined_reports = [
        ("reports.json", reason, line)
        for reason, lines in INVALID_LINES.items()
        for line in lines
    ]
    assert_rows(
        read_output(spark, ingestion.output_dir, "quarantine"),
        [*quarantined_reports, ("cc.json", "bad_time", '{"id": 1, "when": "x"}')],
    )


def test_schema_inference_returns_same_reports_and_lists_extra_fields(spark, tmp_path):
    reports, schema = ingest.infer_reports_schema(
        spark, write_files(tmp_path, {"reports.json": "\n".join(ALL_LINES)})
    )
    assert_rows(reports.select("id", "opening", "reporter"), VALID_LINES.values())
    extra_fields = {
        bug_id: fields
        for bug_id, fields in rows(reports.select("id", "extra_fields"))
        if fields
    }
    assert extra_fields == {3: ["Opening"], 4: ["flags", "votes"]}
    assert "votes: BIGINT" in schema and "reporter: VARIANT" in schema


def test_fast_path_matches_full_json_parsing(spark):
    rng = random.Random(3)
    integers = ["0", "-7", "null", "1" * 18, "9" * 19, "01", "-0", '"5"']
    strings = [
        '""',
        '"a, b: {c}"',
        '"é🐞$1\x7f"',
        "null",
        '"\\n"',
        '"\t"',
        '"\x01"',
        "3.10",
    ]
    lines = []
    for _ in range(2000):
        members = [
            f'"{name}":{rng.choice(integers)}'
            for name in ("id", "opening", "when")
            if rng.random() < 0.7
        ]
        members += [
            f'"{name}": {rng.choice(strings)}'
            for name in records.TEXT_FIELDS
            if rng.random() < 0.3
        ]
        lines.append(
            (rng.choice(["reports.json", "cc.json"]), "{" + ", ".join(members) + "}")
        )

    def parse_with_suffix(suffix: str) -> list[tuple]:
        numbered_lines = [
            (line_id, name, line + suffix) for line_id, (name, line) in enumerate(lines)
        ]
        return rows(
            records.parse_lines(
                create_local_df(spark, numbered_lines, schemas.DUMP_LINES_SCHEMA)
            ).drop("raw_line")
        )

    # A trailing space leaves the record unchanged but bypasses the fast path.
    assert parse_with_suffix("") == parse_with_suffix(" ")


def test_line_ids_preserve_input_order_across_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(3000)]
    files = {
        "reports.json/part-0": "\n".join(lines[:500]),
        "reports.json/part-1": "\n".join(lines[500:]),
    }
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        ordered_rows = (
            dumps.read_lines(spark, write_files(tmp_path, files))
            .orderBy("line_id")
            .collect()
        )
    assert [row.raw_line for row in ordered_rows] == lines


def test_unknown_file_takes_precedence_over_other_outcomes(spark):
    lines = create_local_df(
        spark,
        [(1, "x.json", ""), (2, "x.json", ""), (3, "cc.json", "")],
        schemas.DUMP_LINES_SCHEMA,
    )
    assert_rows(
        dumps.validate_lines(lines),
        [("x.json", "unknown_file", 2, 1, 1), ("cc.json", "blank", 1, 1, 3)],
    )


def test_strict_read_fails_on_invalid_line_in_unused_history_file(spark, tmp_path):
    dump_dir, _ = write_dump(tmp_path, SMALL_TRACKER)
    Path(dump_dir, "cc.json").write_text('\n{"id": 1, "wh')
    with pytest.raises(dumps.BadDump, match=r"Invalid line in cc.json \(malformed\)"):
        dumps.read_tracker(spark, dump_dir, ["short_desc"])


def test_strict_read_reports_missing_files(spark, tmp_path):
    files = {name: "" for name in records.TRACKER_FILES if name != "version.json"}
    with pytest.raises(dumps.BadDump, match="lacks version.json"):
        dumps.read_tracker(spark, write_files(tmp_path, files))


def test_export_ingestion_keeps_valid_elements_and_quarantines_unreadable_files(
    spark, tmp_path
):
    unreadable = [
        '{"cc": [{"id": 9}, {"id"',
        '{"cc": [{"id": 9}]} x',
        '{"cc": {"id": 9}}',
        '{"cc": "[]"}',
        "{}",
        "",
    ]
    files = {
        "1.cc.json": '{\r\n "version": 2,\n "cc": [{"id": 1}, 7, null, "{\\"id\\": 9}", {"id": "x"}, {"id": 2}]}',
        "older/2.version.json": '{"version": [{"id": 3, "what": 6.10}, {"id": 3, "what": 6.10}]}',
        "3.cc.json": '{"a": [[1, 2], {"cc": [{"id": 9}]}], "cc": [ ], "b": {"c": {"d": {"e": [3, 4]}, "f": 5}}}',
        "older/3.cc.json": "",
        "reports.json": '{"reports": [{"id": "4", "reporter": "{u1}"}]}',
        "4.keywords.json": '{"keywords": [{"id": 9}]}',
        **{
            f"{10 + index}.cc.json": content for index, content in enumerate(unreadable)
        },
    }
    ingestion = ingest.receive_exports(
        spark, write_files(tmp_path / "exports", files), str(tmp_path / "out")
    )

    assert_rows(ingestion.write_reports(), [(None, 4, None, "{u1}", None, None)])
    assert_rows(
        ingestion.write_history().select("export_id", "id", "attr", "what"),
        [
            (1, 1, "cc", None),
            (1, 2, "cc", None),
            (2, 3, "version", "6.10"),
            (2, 3, "version", "6.10"),
        ],
    )
    quarantine = read_output(spark, ingestion.output_dir, "quarantine")
    assert_rows(
        quarantine.groupBy("outcome").count(),
        [("malformed", 3), ("bad_id", 1), ("unreadable_file", 7)],
    )


@pytest.mark.parametrize("only_through_hadoop", [False, True])
def test_empty_files_are_listed_on_executors_without_embedding_paths_in_plan(
    spark, tmp_path, only_through_hadoop
):
    empty_files = ["1.cc.json", "a/1.cc.json", "a/b c/2.cc.json", "d/3 .cc.json"]
    ignored_files = {
        "_SUCCESS": "",
        ".4.cc.json": "",
        "a/_temporary/5.cc.json": "",
        "d/1.cc.json": "{}",
        "6.cc.json": " ",
    }
    for name, content in (dict.fromkeys(empty_files, "") | ignored_files).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./all", tmp_path.as_uri()
    )
    file_names = list_empty_files(
        spark, "viewfs://exports/all" if only_through_hadoop else str(tmp_path)
    )
    assert_rows(file_names, [(Path(name).name,) for name in empty_files])
    leaves = file_names._jdf.queryExecution().analyzed().collectLeaves()
    local_relations = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LocalRelation"
    ]
    assert sum(leaf.data().size() for leaf in local_relations) <= 1


def test_non_string_values_are_preserved_verbatim_in_dumps_and_exports(spark, tmp_path):
    lines = [
        f'{{"id": {bug_id}, "rep\\u006frter": {value} }}'
        for bug_id, value in enumerate([*NON_STRING_VALUES, "3.10"])
    ]
    dump_dir = write_files(tmp_path / "dump", {"reports.json": "\n".join(lines)})
    export_json = (
        '{"reports": 1, "rep\\u006frts": [\n'
        + " ,\n".join(lines)
        + '], "z": {"reports": []}}'
    )
    exports_dir = write_files(tmp_path / "exports", {"reports.json": export_json})
    for reports in (
        ingest.receive_dump(spark, dump_dir, f"{tmp_path}/lines").write_reports(),
        ingest.receive_exports(spark, exports_dir, f"{tmp_path}/lists").write_reports(),
        ingest.infer_reports_schema(spark, dump_dir)[0],
    ):
        assert_rows(
            reports.select("id", "reporter"), enumerate([*NON_STRING_VALUES, "3.10"])
        )


def test_export_ingestion_builds_corpus_of_resolved_bugs(spark, tmp_path):
    files = {
        "1.reports.json": '{"reports": [{"id": 1, "current_status": "RESOLVED"}, {"id": 2, "current_status": "NEW"}]}',
        "2.reports.json": '{"reports": [{"id": 1, "current_status": "NEW"}, {"id": 3, "current_status": "RESOLVED"}]}',
        "3.short_desc.json": '{"short_desc": [{"id": 1, "when": 9, "what": "late"}, {"id": 2, "what": "open"}]}',
        "4.short_desc.json": '{"short_desc": [{"id": 1, "when": 5, "what": "NPE in lsp"}]}',
        "words": "in\nno\nhistory",
    }
    ingestion = ingest.receive_exports(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert_rows(
        ingestion.write_corpus(f"{tmp_path}/in/words"),
        [(1, ["npe", "lsp"], 2), (3, [], 0)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("ends_last_line", [True, False])
def test_word_lists_preserve_case_spaces_and_empty_lines(
    spark, tmp_path, line_end, ends_last_line
):
    words = ["an", "An", "an ", "", "an", "é"]
    directory = write_files(
        tmp_path, {"words": line_end.join(words) + line_end * ends_last_line}
    )
    assert_rows(
        read_word_list(spark, f"{directory}/words"), [(word,) for word in set(words)]
    )
