"""Bug tracker test datasets. All bugs, accounts, addresses and malformed records are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from snagmine.schemas import ATTRIBUTES, REPORT_FIELDS
from snagmine.sources.tables import TABLE_SCHEMAS, get_table_path
from tests.support import get_sample_tables_dir

_LOG_ATTRIBUTES = (
    "short_desc",
    "resolution",
    "priority",
    "severity",
    "product",
    "component",
    "op_sys",
    "version",
)
_FIRST_VALUES = {
    1: (
        "NPE in lsp editor: npe npe npe",
        "FIXED",
        "P1",
        "critical",
        "tools",
        "ui",
        "linux",
        "3.0",
    ),
    2: (
        "lsp classpath crash on 12/31/2015",
        "wontfix",
        "P4",
        "enhancement",
        "tools",
        "core",
        "win",
        "3.1",
    ),
    3: ("gfx leak", None, "P2", "major", "base", "core", "mac", "3.0"),
    4: (
        "GFX  leak (see http://x.example) resizing",
        "DUPLICATE",
        "P3",
        "blocker",
        "shell",
        "ui",
        "win",
        "3.0",
    ),
    5: ("lsp hang", "FIXED"),
    6: (),
    7: (
        "gfx npe lsp <br> a@b.example x",
        "INVALID",
        "P5",
        "minor",
        "shell",
        "core",
        "linux",
        "3.1",
    ),
}
_STATUS_OVERRIDES = {3: "NEW", 5: "resolved"}

SMALL_TRACKER = {
    "bug_reports": [
        (bug, 1000, "u1", _STATUS_OVERRIDES.get(bug, "RESOLVED"), None)
        for bug in _FIRST_VALUES
    ],
    "bug_history": [
        (1, "short_desc", 1050, "later title", "u1"),
        *(
            (bug, attr, 1000, value, "u1")
            for bug, values in _FIRST_VALUES.items()
            for attr, value in zip(_LOG_ATTRIBUTES, values)
        ),
    ],
    "dictionary_words": [
        (word,)
        for word in "the in on when see crash editor no history duplicate".split()
    ],
}

# The MD5 digests of these terms share the same first 32 bits.
COLLIDING_TERMS = ("sym3273", "sym87883")

_NOON = datetime(2024, 8, 1, 12, tzinfo=UTC)
_EDGE_CASE_TEXTS = {
    -(2**63): "",
    -7: " \t\r\n ",
    0: "ΟΔΟΣ İstanbul STRAẞE 🐞 🐞🐞 ｚｚ",
    2**63 - 1: "no\xa0break <a\N{LINE SEPARATOR}b> http\x85x 09:15:00🐞123",
    2**40: "ui-. ui.- --verbose .:~-both-~:. ...... it's",
    11: "zork zork zork zork Zork zork: " * 40,
    12: " ".join(COLLIDING_TERMS),
    13: COLLIDING_TERMS[0],
    14: "alfa_1 beta_2 alfa_1 beta_2 gamma_3 the alfa_1 beta_2 gamma_3",
}

_EDGE_CASE_ROWS = {
    "bug_reports": [
        *((bug, None, None, "RESOLVED", None) for bug in [*_EDGE_CASE_TEXTS, 20, 21]),
        (22, 1, "u1", "RESOLVED ", ""),
        (23, 1, "u1", None, None),
        (24, 1, "u1", "NEW", None),
    ],
    "bug_history": [
        *((bug, "short_desc", 5, text, None) for bug, text in _EDGE_CASE_TEXTS.items()),
        *((11, "cc", i % 50, "robot", "robot") for i in range(2500)),
        (20, "short_desc", None, "aaa_no_time", "u1"),
        (20, "short_desc", 2**63 - 1, "🐞_tie", "u1"),
        (20, "short_desc", 2**63 - 1, "ｚ_tie", "u1"),
        (20, "short_desc", -1, None, "u1"),
        (20, "resolution", None, "", None),
        (20, "product", None, "", None),
        (20, "assigned_to", 1, "dev_first", None),
        (20, "assigned_to", None, "dev_untimed", None),
        (20, "keywords", 1, "stray", "u1"),
        (99, "product", 1, "Orphan", "u1"),
    ],
    "bug_labels": [(-7, -3), (21, 900), (24, 1), (99, 1)],
    "bug_templates": [
        (-1, "<product> [alfa_1 beta_2 gamma_3 alfa_1] <details>"),
        (-2, "ZORK zork"),
    ],
    "dictionary_words": [("Zork",), ("zork ",), ("the",)],
    "stop_words": [("beta_2",), ("beta_2",)],
    "dump_lines": [
        (-4, "reports.json", '{"id": 23, "opening": 1, "reporter": "u1"}'),
        (-3, "reports.json", '{"id": 11, "current_status": "RESOLVED"}'),
        (-2, "reports.json", '{"id": "11"}'),
        (-1, "cc.json", '{"id": 11, "when": 7, "what": "robot", "who": "robot"}'),
        (-5, "product.json", '{"id": 20, "what": ""}'),
        (-6, "product.json", '{"id": 20} trailing'),
        (-7, "cc.json", '{"id": 9223372036854775808}'),
        (-8, "cc", '{"id": 1}'),
    ],
    "export_files": [
        (
            -1,
            "reports.json",
            '{"cc": 2, "reports": [{"id": 1, "current_status": "RESOLVED"}, 5, null]}',
        ),
        (-2, "short_desc.json", '{"short_desc": [{"id": 1, "what": "export_term"}]}'),
        (
            -3,
            "short_desc.json",
            '{"short_desc": [{"id": 1, "when": 0, "what": "cut_off"}, {"id"',
        ),
    ],
    "bug_messages": [
        (0, 9, "bugs", _NOON, None, '{"id": 11, "when": 1, "what": "zork zork"}'),
        (
            2**40,
            9,
            "bugs",
            _NOON - timedelta(days=20_000),
            None,
            '{"id": 30, "what": "a  b\\tc alfa_1 beta_2"}',
        ),
        (
            2**40 + 1,
            9,
            "bugs",
            _NOON - timedelta(minutes=5),
            None,
            '{"id": 30, "when": 3, "what": ""}',
        ),
        (5, 8, "bugs", None, None, '{"id": 31, "what": "no_time"}'),
        (6, 8, "Bugs", _NOON, None, '{"id": 32, "what": "other_topic"}'),
    ],
}


def make_messy_tracker() -> dict[str, list[tuple]]:
    samples = {
        name: pq.read_table(
            get_table_path(get_sample_tables_dir("sf0.001"), name)
        ).to_pylist()
        for name in TABLE_SCHEMAS
    }
    return {
        name: [tuple(row.values()) for row in rows] + _EDGE_CASE_ROWS[name]
        for name, rows in samples.items()
    }


def write_dump(output_dir: Path, tracker: dict[str, list[tuple]]) -> tuple[str, str]:
    """Write a tracker as twelve JSON Lines files and a dictionary file. Return the dump directory and dictionary path."""
    records_by_file = {name: [] for name in ATTRIBUTES}
    records_by_file["reports"] = [
        dict(zip(("id", *REPORT_FIELDS), row)) for row in tracker.get("bug_reports", [])
    ]
    for bug, attr, when, what, who in tracker.get("bug_history", []):
        records_by_file.setdefault(attr, []).append(
            {"id": bug, "when": when, "what": what, "who": who}
        )
    dump_dir = output_dir / "dump"
    dictionary_path = output_dir / "words.txt"
    dump_dir.mkdir(parents=True)
    for name, records in records_by_file.items():
        (dump_dir / f"{name}.json").write_text(
            "".join(f"{json.dumps(record)}\n" for record in records)
        )
    dictionary_path.write_text(
        "".join(f"{word}\n" for (word,) in tracker.get("dictionary_words", [])),
        encoding="utf-8",
    )
    return str(dump_dir), str(dictionary_path)
