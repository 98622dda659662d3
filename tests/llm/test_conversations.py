"""Test conversation repair against a brute-force search over edit sequences. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import count, pairwise, product

import pytest

from snagmine.llm import repair_agenda
from snagmine.llm.conversations import repair_conversations, transcript_digests
from snagmine.llm.repair_agenda import EditCosts
from snagmine.scratch import create_local_df, materialize
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    assert_scalable_plan,
    rows,
    temporary_settings,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def detect_faults(messages: list[tuple[str, str]]) -> list[str]:
    last_chars = [text.strip(" \t\n\v\f\r")[-1:] for _, text in messages]
    return [
        (
            "B"
            if not char
            else "D" if messages[i] in messages[:i] else ".T"[char not in ".!?"]
        )
        for i, char in enumerate(last_chars)
    ]


def enumerate_repairs(
    messages: list[tuple], faults: list[str], budget: int, prefix: tuple = ()
) -> Iterator[tuple]:
    """Yield ``(audit, rows)`` for every well-formed repair that costs at most `budget`."""
    role_codes = "".join(role[:1] or "?" for role, _ in prefix)
    if budget < 0 or not re.fullmatch("s?(ua)*u?", role_codes):
        return
    if not messages and re.fullmatch("(s?(ua)+)?", role_codes):
        yield "", prefix
    steps = [(5, "I", [(role, "")], 0) for role in ("user", "assistant")] + [
        (2, "D", [], 1)
    ] * bool(messages)
    if messages and faults[0] in ".T":
        steps.append((5 * (faults[0] == "T"), "K", messages[:1], 1))
        steps += [
            (1 + 5 * (faults[0] == "T"), "R", [(role, messages[0][1])], 1)
            for role in ("user", "assistant")
        ]
    for cost, edit, emitted, n_consumed in steps:
        for audit, repaired in enumerate_repairs(
            messages[n_consumed:],
            faults[n_consumed:],
            budget - cost,
            (*prefix, *emitted),
        ):
            yield edit + audit, repaired


def find_best_repair(messages: list[tuple], faults: list[str]) -> tuple:
    return next(
        (cost, *min(repairs))
        for cost in count()
        if (repairs := list(enumerate_repairs(messages, faults, cost)))
    )


def reference_repairs(turns: list[tuple]) -> list[tuple]:
    """Return each conversation's expected summary, followed by the digest of its repaired rows."""
    turns_by_conv_id = defaultdict(list)
    summaries = []
    for conv_id, turn, role, text in turns:
        turns_by_conv_id[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_turns in turns_by_conv_id.items():
        messages, turn_numbers = [row[2:] for row in sorted(conv_turns)], {
            turn for has_turn, turn, *_ in conv_turns if has_turn
        }
        faults = detect_faults(messages)
        n_missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        )
        cost, audit, repaired = find_best_repair(messages, faults)
        digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        summaries.append(
            (
                conv_id,
                n_missing_turns,
                *map(faults.count, "BDT"),
                n_invalid_transitions,
                cost,
                audit,
                digest,
            )
        )
    return summaries


def collect_summary_with_digests(repair) -> list[tuple]:
    digests = dict(rows(transcript_digests(repair.turns)))
    return [
        (*row, digests.get(row[0], sha256().hexdigest()))
        for row in rows(repair.summary)
    ]


def test_agenda_repair_matches_brute_force_for_all_short_sequences():
    for length in range(1, 4):
        for codes in product(product("sua-", ".TD"), repeat=length):
            messages = [(role, "") for role, _ in codes]
            faults = [fault for _, fault in codes]
            (repair,) = repair_agenda.repair_segment(
                "".join(map("".join, codes)), True, True, EditCosts()
            )
            assert (repair.cost, repair.script[:-1:2]) == find_best_repair(
                messages, faults
            )[:2]


def test_agenda_stops_at_goal_and_requires_all_premises():
    axioms = {
        ("a",): (1, "a"),
        ("b",): (3, "b"),
        ("c",): (4, "c"),
        ("heavy",): (9, "h"),
    }
    deductions = [
        (("goal",), [("b",), ("a",)]),
        (("goal",), [("c",)]),
        (("never",), [("a",), ("unknown",)]),
    ]
    assert repair_agenda.min_cost_derivations(
        axioms, deductions, {("goal",), ("never",)}
    ) == {("goal",): (4, "ba")}


@pytest.mark.parametrize("fan_in, options", [(256, {}), (2, LARGE_DATA_SETTINGS)])
def test_repairs_are_optimal_regardless_of_segmentation(spark, fan_in, options):
    rng = random.Random(22)
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "admin", "", None]
    texts = [
        "Hi.",
        "Why?",
        "No! \n",
        "Ça va.",
        "Fine.",
        "a:b.",
        "cut of",
        "end. ",
        "",
        " \t",
        None,
    ]
    turns = [
        (
            conv_id,
            rng.choice([None, *range(-2, 12)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(150)]
        for _ in range(rng.randrange(1, 8))
    ]
    turns += turns[::15]
    with temporary_settings(spark, options):
        repair = repair_conversations(
            with_conflicting_columns(create_local_df(spark, turns, TURNS_SCHEMA)),
            fan_in=fan_in,
        )
        assert_scalable_plan(repair.turns)
        assert collect_summary_with_digests(repair) == reference_repairs(turns)


def test_repaired_turns_record_provenance(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello?"),
        ("assistant", "Hello?"),
        ("assistant", "Hi."),
    ]
    turns = create_local_df(
        spark,
        [(1, turn, *row) for turn, row in enumerate([*messages, ("user", "Bye.")])],
        TURNS_SCHEMA,
    )
    expected = [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hello?", "R"),
        (3, "assistant", "Hi.", "K"),
    ]
    assert_rows(
        repair_conversations(turns).turns,
        [(1, position, *row) for position, row in enumerate(expected)],
    )
    expected += [(4, "user", "Bye.", "K"), (None, "assistant", "", "I")]
    custom_cost_repair = repair_conversations(
        turns, EditCosts(rerole=2, delete=9, insert=3)
    )
    assert_rows(
        custom_cost_repair.turns,
        [(1, position, *row) for position, row in enumerate(expected)],
    )


def test_handles_very_long_conversations_and_texts(spark):
    long_text = "word " * 400_000
    long_conversation = [
        (1, turn, ("user", "assistant")[turn % 2 and turn != 7001], f"Line {turn}.")
        for turn in range(12_000)
    ]
    long_text_turns = [
        (2, -(2**63), "user", f"{long_text}a."),
        (2, 2**63 - 1, "user", f"{long_text}b."),
    ]
    duplicate_turns = [(3, 0, "user", "Again.")] * 3000
    repair = repair_conversations(
        create_local_df(
            spark, long_conversation + long_text_turns + duplicate_turns, TURNS_SCHEMA
        ).repartition(3),
        fan_in=32,
    )
    audit = "K" * 7001 + "R" + "K" * 4998
    expected = [(1, 0, 0, 0, 0, 2, 1, audit), (2, None, 0, 0, 0, 1, 1, "KR")]
    assert rows(repair.summary) == [
        *expected,
        (3, 0, 0, 2999, 0, 2999, 6000, "D" * 3000),
    ]
    repaired = materialize(repair.turns)
    assert rows(repaired.filter("conv_id = 1").select("position", "text")) == [
        (row[1], row[3]) for row in long_conversation
    ]
    assert rows(repaired.filter("conv_id > 1").select("position", "text")) == [
        (0, long_text_turns[0][3]),
        (1, long_text_turns[1][3]),
    ]


def test_empty_input_returns_no_repairs(spark):
    assert (
        collect_summary_with_digests(
            repair_conversations(create_local_df(spark, [], TURNS_SCHEMA))
        )
        == []
    )
