"""Solve the cutting-stock problem over a histogram of sizes by column generation (Gilmore and Gomory, 1961).

``demand[i]`` is the number of items of size ``i + 1``, and the bin capacity is ``len(demand)``. A *pattern* gives the
number of items of each size in one bin. An item may also stay unassigned, to be split across bins without waste. That
costs its fraction of a bin plus a ``cut_cost`` penalty, so patterns that waste more than that are never chosen.
Problem size does not depend on the number of items.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

_TOLERANCE = 1e-7


def choose_patterns(demand: np.ndarray, cut_cost: float) -> dict[Pattern, int]:
    """Return the number of bins to fill with each pattern, never exceeding the demand.

    The LP solution is rounded down, then up wherever enough items remain, and the residual demand is solved again.
    """
    bin_counts = Counter()
    remaining = demand.astype(np.int64)
    while remaining.any():
        patterns, amounts = solve_lp_relaxation(remaining, cut_cost)
        integer_parts, fractions = np.divmod(amounts, 1)
        rounded_up = [
            (index, 1)
            for index in np.argsort(-fractions, kind="stable")
            if fractions[index] > 0.01
        ]
        n_before = remaining.sum()
        for index, target_bins in [*enumerate(integer_parts), *rounded_up]:
            pattern = patterns[index]
            n_bins = min(
                int(target_bins),
                int((remaining[pattern > 0] // pattern[pattern > 0]).min()),
            )
            if n_bins > 0:
                bin_counts[tuple(pattern.tolist())] += n_bins
                remaining -= n_bins * pattern
        if remaining.sum() == n_before:
            break
    return dict(bin_counts)


def solve_lp_relaxation(
    demand: np.ndarray, cut_cost: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional bin counts of a minimum-cost solution.

    The revised simplex method starts with every item unassigned. Its dual prices define a knapsack subproblem, whose
    patterns enter the basis as long as one of them has a negative reduced cost.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    slack_columns = np.eye(len(sizes))
    slack_costs = sizes / capacity * (1 + cut_cost)
    basis = slack_columns.copy()
    basis_costs = slack_costs.copy()
    basis_inverse = slack_columns.copy()
    is_pattern = np.zeros(len(sizes), bool)
    # Perturb the demand slightly so that degenerate pivots don't stall on ties.
    amounts = demand[sizes - 1] * (
        1 + 1e-9 * np.random.default_rng(0).uniform(1, 2, len(sizes))
    )
    has_improved = True
    while has_improved:
        has_improved = False
        columns = np.vstack(
            [
                slack_columns,
                solve_knapsack(sizes, basis_costs @ basis_inverse, capacity),
            ]
        )
        column_costs = np.append(slack_costs, np.ones(len(sizes)))
        while (
            gains := columns @ (basis_costs @ basis_inverse) - column_costs
        ).max() > _TOLERANCE:
            entering, has_improved = gains.argmax(), True
            direction = basis_inverse @ columns[entering]
            candidate_rows = np.flatnonzero(direction > _TOLERANCE)
            pivot_row = candidate_rows[
                (amounts[candidate_rows] / direction[candidate_rows]).argmin()
            ]
            multipliers = direction / direction[pivot_row]
            multipliers[pivot_row] -= 1 / direction[pivot_row]
            basis_inverse -= np.outer(multipliers, basis_inverse[pivot_row])
            amounts = np.maximum(amounts - multipliers * amounts[pivot_row], 0)
            basis[pivot_row], basis_costs[pivot_row] = (
                columns[entering],
                column_costs[entering],
            )
            is_pattern[pivot_row] = entering >= len(sizes)
    patterns = np.zeros((is_pattern.sum(), capacity), np.int64)
    patterns[:, sizes - 1] = basis[is_pattern]
    return patterns, amounts[is_pattern]


def solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem: for each of the ascending ``sizes``, find the best pattern including it."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for sub_capacity, n_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    ):
        candidates = values[sub_capacity - sizes[:n_fitting]] + prices[:n_fitting]
        if n_fitting and candidates[best := candidates.argmax()] > 0:
            values[sub_capacity], patterns[sub_capacity] = (
                candidates[best],
                patterns[sub_capacity - sizes[best]],
            )
            patterns[sub_capacity, best] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))
