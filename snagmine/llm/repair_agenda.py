"""Find the minimum-cost repair of a conversation segment as a minimum-weight derivation in a weighted hypergraph.

An item states that a prefix of the rows can be edited to transition between two states of the role grammar. A
deduction combines such an item with an edit. Its weight is the sum of their costs and the concatenation of their edit
scripts. This is monotone and never less than either input, so an item's weight is final the first time it is popped
from the agenda, a priority queue (Knuth, "A generalization of Dijkstra's algorithm", 1977).

An edit script has two characters per edit: the operation code and the resulting role code. The state determines the
role, so scripts sort in the same order as their operation codes alone.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
SYSTEM = "s"
USER = "u"
ASSISTANT = "a"
NO_ROLE = "-"
SOUND = "."
BLANK = "B"
DUPLICATE = "D"
TRUNCATED = "T"
# Terminates each segment's edit script, so a conversation's script can be split back into segments.
SEGMENT_END = "|"

# State machine for the grammar (s?(ua)+)?. Each state is named after the role that transitions into it.
START, END = "^", "$"
SUCCESSORS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
ACCEPTING_STATES = (START, ASSISTANT)

Item = tuple
Weight = tuple[int, str]


class EditCosts(NamedTuple):
    """The cost of each edit operation and the penalty for retaining a truncated row. The keep operation is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class EditOption(NamedTuple):
    """A candidate edit script for a segment of rows, transitioning from state `entry` to state `exit`."""

    entry: str
    exit: str
    cost: int
    script: str


def min_cost_derivations(
    axioms: Mapping[Item, Weight],
    deductions: Iterable[tuple[Item, Sequence[Item]]],
    goals: set[Item],
) -> dict[Item, Weight]:
    """Return the minimum weight of each derivable goal. A deduction is a conclusion and its ordered premises."""
    deductions_by_premise = defaultdict(list)
    for conclusion, premises in deductions:
        for premise in premises:
            deductions_by_premise[premise].append((conclusion, premises))

    agenda = [(weight, item) for item, weight in axioms.items()]
    heapq.heapify(agenda)
    best_weights, n_remaining_goals = {}, len(goals)
    while agenda and n_remaining_goals:
        weight, item = heapq.heappop(agenda)
        if item in best_weights:
            continue
        best_weights[item] = weight
        n_remaining_goals -= item in goals
        for conclusion, premises in deductions_by_premise[item]:
            if conclusion not in best_weights and all(
                premise in best_weights for premise in premises
            ):
                costs, scripts = zip(*map(best_weights.get, premises))
                heapq.heappush(agenda, ((sum(costs), "".join(scripts)), conclusion))
    return {goal: best_weights[goal] for goal in sorted(goals) if goal in best_weights}


def merge_segment_options(
    segments: Sequence[Sequence[EditOption]], is_first: bool, costs: EditCosts
) -> list[EditOption]:
    """Merge consecutive segments into the best option per entry and exit state, allowing insertions before each."""
    axioms, deductions = {}, []
    insertions = [
        (state, role)
        for state, roles in SUCCESSORS.items()
        for role in roles
        if role != SYSTEM
    ]
    for _, role in insertions:
        axioms["insert", role] = costs.insert, INSERT + role
    for index, options in enumerate(segments):
        for option in options:
            axioms["edit", index, option.entry, option.exit] = (
                option.cost,
                option.script,
            )

    entry_states = [START] if is_first else list(SUCCESSORS)
    for entry in entry_states:
        axioms["prefix", entry, 0, entry] = 0, ""
        for index, options in enumerate(segments):
            prefix, extended = ("prefix", entry, index), ("prefix", entry, index + 1)
            deductions += [
                ((*prefix, role), [(*prefix, state), ("insert", role)])
                for state, role in insertions
            ]
            deductions += [
                ((*extended, dst), [(*prefix, src), ("edit", index, src, dst)])
                for src, dst, _, _ in options
            ]

    goals = {
        ("prefix", entry, len(segments), option.exit)
        for entry in entry_states
        for option in segments[-1]
    }
    best_weights = min_cost_derivations(axioms, deductions, goals)
    return [
        EditOption(entry, state, *weight)
        for (_, entry, _, state), weight in best_weights.items()
    ]


def repair_segment(
    shape: str, is_first: bool, is_last: bool, costs: EditCosts
) -> list[EditOption]:
    """Return the repair options for a segment. A complete conversation has exactly one.

    `shape` encodes each row as two characters: its role and its fault code.
    """
    segments = [
        list(_row_options(role, fault, costs))
        for role, fault in zip(shape[::2], shape[1::2])
    ]
    if is_last:
        segments.append([EditOption(state, END, 0, "") for state in ACCEPTING_STATES])
    merged_options = merge_segment_options(segments, is_first, costs)
    return [
        option._replace(script=option.script + SEGMENT_END) for option in merged_options
    ]


def _row_options(role: str, fault: str, costs: EditCosts) -> Iterator[EditOption]:
    penalty = costs.truncated * (fault == TRUNCATED)
    for state, successors in SUCCESSORS.items():
        yield EditOption(state, state, costs.delete, DELETE + NO_ROLE)
        for successor in () if fault in (BLANK, DUPLICATE) else successors:
            if successor == role:
                yield EditOption(state, successor, penalty, KEEP + successor)
            elif successor != SYSTEM:
                yield EditOption(
                    state, successor, costs.rerole + penalty, REROLE + successor
                )
