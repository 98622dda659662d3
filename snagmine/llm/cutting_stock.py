"""Plan sequence packing from a length histogram by solving the cutting stock problem with column generation.

A pattern gives the number of items of each size in one sequence. The linear program minimizes the number of sequences
needed to cover the histogram exactly. The simplex method solves it over the known patterns, and a knapsack over its
dual prices generates better ones. The cost depends on the number of distinct sizes, not on the number of items.
"""

from collections import deque

import numpy as np

EPSILON = 1e-9
PIVOTS_PER_PRICING = 64
# Column generation tails off, so stop early once PATIENCE pricing rounds reduce the sequence count by a fraction less
# than LEAST_GAIN. This is safe because the solution is feasible after every step.
PATIENCE, LEAST_GAIN = 20, 1e-4

Plan = list[tuple[np.ndarray, int]]


def plan_sequences(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Plan:
    """Return ``(pattern, count)`` pairs that pack exactly ``demand[i]`` items of ``sizes[i]`` (sorted ascending)."""
    patterns, lp_counts = solve_relaxation(sizes, demand, capacity)
    remaining = demand.copy()
    counts = np.zeros(len(patterns), np.int64)
    rounding_order = np.argsort(np.floor(lp_counts) - lp_counts, kind="stable")
    for targets in (np.floor(lp_counts), np.round(lp_counts)):
        for row in rounding_order:
            in_pattern = patterns[row] > 0
            increment = min(
                int(targets[row]) - counts[row],
                (remaining[in_pattern] // patterns[row, in_pattern]).min(),
            )
            counts[row] += increment
            remaining -= increment * patterns[row]
    rounded_plan = [
        (pattern, count) for pattern, count in zip(patterns, counts.tolist()) if count
    ]
    return rounded_plan + _first_fit(sizes, remaining, capacity)


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the final basis patterns (one per row) and their fractional counts."""
    patterns = _greedy_basis(sizes, demand, capacity)
    basis_inverse = np.linalg.inv(patterns.T)
    counts = np.maximum(basis_inverse @ demand, 0)
    objective_history = deque([np.inf], PATIENCE)
    while counts.sum() < (1 - LEAST_GAIN) * objective_history[0]:
        objective_history.append(counts.sum())
        prices = basis_inverse.sum(axis=0)
        candidates = best_patterns(sizes, prices, capacity).astype(float)
        if (candidates @ prices <= 1 + EPSILON).all():
            break
        for _ in range(PIVOTS_PER_PRICING):
            values = candidates @ prices
            if values.max() <= 1 + EPSILON:
                break
            entering = candidates[values.argmax()]
            direction = basis_inverse @ entering
            ratios = np.divide(
                counts,
                direction,
                out=np.full(len(counts), np.inf),
                where=direction > 1e-7,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(direction)
            basis_inverse[affected_rows] -= np.outer(
                direction[affected_rows], pivot_row
            )
            counts = np.maximum(counts - ratios[leaving] * direction, 0)
            patterns[leaving], basis_inverse[leaving], counts[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
            prices -= (values.max() - 1) * pivot_row
    return patterns, counts


def best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > EPSILON)[::-1]:
        size, price = sizes[item], prices[item]
        while size <= capacity:
            candidate_value = best_value[:-size] + price
            is_better = candidate_value > best_value[size:] + EPSILON
            best_value[size:][is_better], last_item[size:][is_better] = (
                candidate_value[is_better],
                item,
            )
            size, price = 2 * size, 2 * price
    patterns = np.zeros((capacity + 1, len(sizes)), np.int32)
    for space in np.flatnonzero(last_item >= 0):
        patterns[space] = patterns[space - sizes[last_item[space]]]
        patterns[space, last_item[space]] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int32)


def _greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while len(
        candidates := np.flatnonzero((available > pattern) & (sizes <= free_space))
    ):
        item = candidates[-1]
        pattern[item] = min(available[item], free_space // sizes[item])
        free_space -= pattern[item] * sizes[item]
    return pattern


def _greedy_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """Build an initial simplex basis. Each pattern exhausts one size, so the patterns are linearly independent."""
    patterns = np.zeros((len(sizes), len(sizes)), np.int64)
    remaining = demand.astype(float)
    available = np.full(len(sizes), capacity)
    for pattern in patterns:
        pattern[:] = _greedy_pattern(sizes, available, capacity)
        max_uses = np.divide(
            remaining, pattern, out=np.full(len(remaining), np.inf), where=pattern > 0
        )
        remaining = np.maximum(remaining - max_uses.min() * pattern, 0)
        available[max_uses.argmin()] = 0
    return patterns


def _first_fit(sizes: np.ndarray, remaining: np.ndarray, capacity: int) -> Plan:
    """Pack the demand remaining after rounding, which is less than one sequence per pattern."""
    plan = []
    while remaining.any():
        pattern = _greedy_pattern(sizes, remaining, capacity)
        count = int((remaining[pattern > 0] // pattern[pattern > 0]).min())
        remaining = remaining - count * pattern
        plan.append((pattern, count))
    return plan
