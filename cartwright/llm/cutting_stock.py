"""A column generation solver for the cutting-stock problem (Gilmore and Gomory, 1961).

The input is a histogram of item sizes, so the runtime depends on the bin capacity and not on the
number of items. A *pattern* gives the number of items of each size in one bin.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

RELATIVE_GAP = 2e-4
"""The LP solver stops within this relative gap of its lower bound, or within half a bin of it."""

MAX_PRICING_ROUNDS = 1000
PIVOTS_PER_ROUND = 64

ROUNDING_THRESHOLDS = (1.0, 0.8, 0.65, 0.5, 0.5)
"""The fractional part at which a pattern's bin count is rounded up, for each successive LP solve."""

_EPSILON = 1e-7


class Pattern(NamedTuple):
    """The number of items of each size in a bin, and the number of such bins."""

    items: dict[int, int]
    bins: int


def solve_cutting_stock(demand: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that meet the demand exactly, using a near-minimal number of bins."""
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    if sizes[0] < 1 or sizes[-1] > capacity:
        raise ValueError(f"Item sizes must lie between 1 and {capacity}")
    counts = np.array([demand[size] for size in sizes])
    return [
        Pattern({int(sizes[i]): int(pattern[i]) for i in np.flatnonzero(pattern)}, bins)
        for pattern, bins in _solve_by_rounding(sizes, counts, capacity)
    ]


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one pattern per size, as rows, and the fractional number of bins that use each.

    Uses the revised simplex method, with entering columns generated by a knapsack over the dual
    prices. Every basis meets the demand, so stopping early uses more bins but never drops an item.
    """
    basis = _build_greedy_basis(sizes, demand, capacity)
    lower_bound = float(sizes @ demand) / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        bins = basis.uses.sum()
        candidates = _solve_pricing_problem(sizes, basis.prices, capacity)
        lower_bound = max(
            lower_bound, bins / max(1.0, (candidates @ basis.prices).max())
        )
        if bins - lower_bound <= max(0.5, RELATIVE_GAP * lower_bound):
            break
        for _ in range(PIVOTS_PER_ROUND):
            best = candidates[(candidates @ basis.prices).argmax()]
            if best @ basis.prices <= 1 + _EPSILON:
                break
            basis.enter(best)
    return basis.patterns.astype(np.int64), basis.uses


class _SimplexBasis:
    """A basis of one pattern per size, with bin counts and dual prices. Starts at one item per bin."""

    def __init__(self, demand: np.ndarray) -> None:
        self.patterns = np.eye(len(demand))
        self._inverse = np.eye(len(demand))
        self.uses = demand.astype(np.float64)
        self.prices = np.ones(len(demand))

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot the pattern into the basis and return the index of the pattern it replaces."""
        nonzero = np.flatnonzero(pattern)
        direction = self._inverse[:, nonzero] @ pattern[nonzero]
        decreasing = np.flatnonzero(direction > _EPSILON)
        affected = np.flatnonzero(direction)
        # The epsilon breaks ties at zero towards the largest pivot, which is the most stable.
        leaving = decreasing[
            np.argmin((self.uses[decreasing] + _EPSILON) / direction[decreasing])
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.prices += (1 - pattern @ self.prices) * pivot_row
        self._inverse[affected] -= np.outer(direction[affected], pivot_row)
        self.patterns[leaving], self._inverse[leaving], self.uses[leaving] = (
            pattern,
            pivot_row,
            step,
        )
        return leaving


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> _SimplexBasis:
    """Build an initial basis of largest-first patterns, each used until another size runs out."""
    basis = _SimplexBasis(demand)
    available = np.full(len(sizes), capacity)
    for _ in sizes:
        available[basis.enter(_fill_bin_largest_first(sizes, available, capacity))] = 0
    return basis


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, from a single unbounded knapsack."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for space in range(sizes[0], capacity + 1):
        num_fitting = np.searchsorted(sizes, space, side="right")
        totals = prices[:num_fitting] + values[space - sizes[:num_fitting]]
        best = totals.argmax()
        if totals[best] > 0:
            values[space], patterns[space] = totals[best], patterns[space - sizes[best]]
            patterns[space, best] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _solve_by_rounding(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Round the LP solution, re-solve for the remaining demand, and pack the rest largest first."""
    remaining, plan = demand.copy(), []

    def apply_pattern(pattern: np.ndarray, max_bins: float) -> None:
        used = pattern > 0
        if bins := int(min(max_bins, (remaining[used] // pattern[used]).min())):
            remaining[used] -= bins * pattern[used]
            plan.append((pattern, bins))

    for threshold in ROUNDING_THRESHOLDS:
        if not remaining.any():
            break
        has_demand = remaining > 0
        lp_patterns, bin_counts = solve_lp_relaxation(
            sizes[has_demand], remaining[has_demand], capacity
        )
        patterns = np.zeros((len(lp_patterns), len(sizes)), np.int64)
        patterns[:, has_demand] = lp_patterns
        for i in np.argsort(-bin_counts, kind="stable"):
            apply_pattern(patterns[i], bin_counts[i] + 1 - threshold + _EPSILON)
    while remaining.any():
        apply_pattern(_fill_bin_largest_first(sizes, remaining, capacity), np.inf)
    return plan


def _fill_bin_largest_first(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while len(
        candidates := np.flatnonzero((sizes <= free_space) & (pattern < available))
    ):
        largest = candidates[-1]
        pattern[largest] = min(available[largest], free_space // sizes[largest])
        free_space -= pattern[largest] * sizes[largest]
    return pattern
