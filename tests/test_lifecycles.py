"""Test bug lifecycles against hand-computed results for several time bucket sizes."""

import pytest

from snagmine import schemas
from snagmine.operators.lifecycles import bug_lifecycles
from snagmine.scratch import create_local_df
from tests.support import assert_scalable_plan, rows

STATUSES = [
    "REOPENED",
    "NEW",
    "RESOLVED",
    "REOPENED",
    "REOPENED",
    None,
    "REOPENED",
    "reopened",
    "RESOLVED",
    "REOPENED",
]
ASSIGNEES = [
    "ui-inbox",
    "ann",
    "",
    "ann",
    "bob",
    "core-inbox",
    "bob",
    "ann",
    None,
    "Ann",
]


@pytest.mark.parametrize("block_bits", [0, 2, 14])
def test_transitions_are_counted_once_within_and_across_buckets(spark, block_bits):
    values_by_attr = {"bug_status": STATUSES, "assigned_to": ASSIGNEES, "cc": ASSIGNEES}
    history = [
        (1, attr, ts, value, None)
        for attr, values in values_by_attr.items()
        for ts, value in enumerate(values, -3)
    ] * 2
    history += [
        (1, "bug_status", None, "RESOLVED", None),
        (2, "bug_status", 2**63 - 1, "RESOLVED", None),
    ]
    history += [
        (3, "assigned_to", ts, assignee, None)
        for ts, assignee in [(5, "b"), (5, "a"), (6, "b")]
    ]
    history.append((99, "bug_status", 1, "REOPENED", None))
    reports = [
        (bug_id, opened_at, None, None, None)
        for bug_id, opened_at in [(1, 4), (2, -1), (3, None), (4, 0)]
    ]

    input_dfs = create_local_df(
        spark, reports, schemas.REPORTS_SCHEMA
    ), create_local_df(spark, history, schemas.HISTORY_SCHEMA)
    lifecycles_df = bug_lifecycles(*input_dfs, block_bits)
    assert_scalable_plan(lifecycles_df)
    assert rows(lifecycles_df) == [
        (1, -1, -5, 3, 3),
        (2, 2**63 - 1, None, 0, 0),
        (3, None, None, 0, 1),
        (4, None, None, 0, 0),
    ]
