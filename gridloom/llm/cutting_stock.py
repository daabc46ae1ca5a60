"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of lengths, so the cost is independent of the number of items.
"""

from __future__ import annotations

import heapq

import numpy as np

_TOLERANCE = 1e-9
_DUAL_SMOOTHING = 0.9


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute a single-threaded matrix-vector product. At this size, BLAS threading costs more than it saves."""
    return np.einsum("ij,j->i", matrix, vector)


def choose_length_classes(histogram: np.ndarray, max_classes: int) -> np.ndarray:
    """Return up to `max_classes` ascending lengths to round up to, greedily merging classes to minimise waste."""
    lengths = np.flatnonzero(histogram).tolist()
    counts = {length: int(histogram[length]) for length in lengths}
    next_length = dict(zip(lengths, lengths[1:], strict=False))
    prev_length = dict(zip(lengths[1:], lengths, strict=False))
    heap = [(0, length) for length in next_length]
    while len(counts) > max_classes:
        cached_waste, length = heapq.heappop(heap)
        if (waste := counts[length] * (next_length[length] - length)) > cached_waste:
            heapq.heappush(heap, (waste, length))
            continue
        counts[next_length[length]] += counts.pop(length)
        next_length[prev_length.get(length)], prev_length[next_length[length]] = (
            next_length[length],
            prev_length.get(length),
        )
    return np.array(sorted(counts), np.int64)


def find_best_patterns(
    lengths: np.ndarray, values: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack. Row i holds the item counts of the highest-value pattern containing item i.

    All rows share one DP table: `best_value[c]` is the optimum for capacity c, and `last_item[c]` its backpointer.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (length, value) in enumerate(
        zip(lengths.tolist(), values.tolist(), strict=True)
    ):
        is_undominated = value > best_value[length] + _TOLERANCE
        while is_undominated and length <= capacity:
            candidate_values = best_value[:-length] + value
            last_item[length:][candidate_values > best_value[length:]] = item
            np.maximum(best_value[length:], candidate_values, out=best_value[length:])
            length, value = 2 * length, 2 * value

    patterns = np.eye(len(lengths))
    rows = np.arange(len(lengths))
    free_capacity = capacity - lengths
    while len(rows := rows[last_item[free_capacity[rows]] >= 0]):
        items = last_item[free_capacity[rows]]
        patterns[rows, items] += 1
        free_capacity[rows] -= lengths[items]
    return patterns


class _SimplexBasis:
    """A revised simplex basis: one pattern per item, each pattern's usage count, and the basis inverse."""

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int) -> None:
        self.patterns = np.diag(capacity // lengths)
        self.inverse = np.diag(1 / (capacity // lengths))
        self.uses = _matvec(self.inverse, demand)

    @property
    def duals(self) -> np.ndarray:
        return self.inverse.sum(axis=0)

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot a pattern into the basis using the minimum ratio test, and return the leaving pattern's row."""
        direction = _matvec(self.inverse, pattern)
        ratios = np.divide(
            self.uses,
            direction,
            out=np.full(len(direction), np.inf),
            where=direction > 1e-7,
        )
        row = ratios.argmin()
        pivot_row = self.inverse[row] / direction[row]
        nonzero_rows = np.flatnonzero(direction)
        self.inverse[nonzero_rows] -= direction[nonzero_rows, None] * pivot_row
        self.uses = np.maximum(self.uses - ratios[row] * direction, 0)
        self.patterns[row], self.inverse[row], self.uses[row] = (
            pattern,
            pivot_row,
            ratios[row],
        )
        return row


def _build_greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> _SimplexBasis:
    """Build a warm-start basis by filling bins around the longest remaining item, leaving short items for last."""
    basis = _SimplexBasis(lengths, demand, capacity)
    is_remaining = np.ones(len(lengths), bool)
    while is_remaining.any():
        pattern = np.zeros(len(lengths))
        pattern[is_remaining] = find_best_patterns(
            lengths[is_remaining], (lengths[is_remaining] / capacity) ** 1.01, capacity
        )[-1]
        is_remaining[basis.enter(pattern)] = False
    return basis


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation to within a relative `gap` or one bin, returning patterns and fractional counts.

    A knapsack pricing subproblem generates candidate patterns. The duals are smoothed towards the prices with
    the best lower bound so far (Wentges, 1997), which excludes wasteful patterns and avoids most pivots.
    """
    # Perturb the demand to keep the simplex from cycling on degenerate solutions.
    demand = demand + 1e-4 * np.random.default_rng(0).random(len(demand))
    basis = _build_greedy_basis(lengths, demand, capacity)
    best_prices = lengths / capacity
    smoothing = _DUAL_SMOOTHING
    while True:
        prices = smoothing * best_prices + (1 - smoothing) * basis.duals
        candidates = find_best_patterns(lengths, prices, capacity)
        # Scaling prices so no pattern's value exceeds 1 makes them dual feasible, giving a lower bound (Farley, 1990).
        best_prices = max(
            best_prices, prices / _matvec(candidates, prices).max(), key=demand.dot
        )

        best_gain = _matvec(candidates, basis.duals).max() - 1
        smoothing = (
            _DUAL_SMOOTHING if best_gain > _TOLERANCE else smoothing * _DUAL_SMOOTHING
        )
        while (gains := _matvec(candidates, basis.duals) - 1).max() > max(
            best_gain / 4, _TOLERANCE
        ):
            basis.enter(candidates[gains.argmax()])
        if basis.uses.sum() - best_prices @ demand <= max(
            gap * best_prices @ demand, 1
        ):
            return basis.patterns, basis.uses


def _round_solution(
    patterns: np.ndarray,
    pattern_counts: np.ndarray,
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
) -> list[tuple[np.ndarray, int]]:
    """Round pattern counts down, then up where demand allows, and pack the remainder by best-fit decreasing."""
    plan, remaining = [], demand.copy()
    for target_counts in (np.floor(pattern_counts), np.round(pattern_counts % 1)):
        for row in np.argsort(-(pattern_counts % 1), kind="stable"):
            in_pattern = patterns[row] > 0
            if n_bins := int(
                min(
                    target_counts[row],
                    (remaining[in_pattern] // patterns[row, in_pattern]).min(),
                )
            ):
                plan.append((patterns[row], n_bins))
                remaining -= n_bins * patterns[row]

    bins, free_capacity = [], np.zeros(0, np.int64)
    for item in reversed(range(len(lengths))):
        while remaining[item]:
            if not (free_capacity >= lengths[item]).any():
                bins.append(np.zeros(len(lengths), np.int64))
                free_capacity = np.append(free_capacity, capacity)
            best_bin = np.where(
                free_capacity >= lengths[item], free_capacity, capacity + 1
            ).argmin()
            n_packed = min(remaining[item], free_capacity[best_bin] // lengths[item])
            bins[best_bin][item] += n_packed
            free_capacity[best_bin] -= n_packed * lengths[item]
            remaining[item] -= n_packed
    return plan + [(pattern, 1) for pattern in bins]


def solve_cutting_stock(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that meet the demand exactly. A pattern holds one count per item."""
    if not len(lengths):
        return []
    return _round_solution(
        *solve_relaxation(lengths, demand, capacity, gap), lengths, demand, capacity
    )
