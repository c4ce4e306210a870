"""The cutting-stock problem on a size histogram, solved by column generation (Gilmore and Gomory, 1961).

`demand[i]` is the number of pieces of size `i + 1`, and the bin capacity is `len(demand)`. A pattern gives the number
of pieces of each size in one bin. Runtime depends only on the number of sizes, not on the number of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPSILON = 1e-9
_NEGLIGIBLE_BINS = 0.05
_PIVOTS_PER_SIZE = 20


def plan_patterns(
    demand: np.ndarray, tolerance: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and their bin counts, such that every piece is packed exactly once.

    Counts from the LP relaxation are rounded down, and the few remaining pieces are packed by best-fit decreasing.
    """
    patterns, fractional_counts = solve_relaxation(demand, tolerance)
    remaining = demand.copy()
    counts = np.zeros(len(patterns), np.int64)
    for index, pattern in enumerate(patterns):
        is_used = pattern > 0
        counts[index] = min(
            int(fractional_counts[index] + 1e-6),
            (remaining[is_used] // pattern[is_used]).min(),
        )
        remaining -= counts[index] * pattern
    extra_bins = _best_fit_decreasing(remaining)
    return np.vstack([patterns[counts > 0], *extra_bins]), np.append(
        counts[counts > 0], np.ones(len(extra_bins), np.int64)
    )


def solve_relaxation(
    demand: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional counts that meet the demand with the fewest bins, within relative `tolerance`.

    Uses the revised simplex method, solving a knapsack over the dual prices to find the entering column.
    Every basis is feasible, so reaching the pivot limit only results in extra padding.
    """
    capacity = len(demand)
    patterns = np.eye(capacity, dtype=np.int64)
    basis_inverse = np.eye(capacity)

    def compute_direction(pattern: np.ndarray) -> np.ndarray:
        return basis_inverse[:, pattern > 0] @ pattern[pattern > 0]

    def pivot(leaving: int, entering: np.ndarray) -> None:
        direction = compute_direction(entering)
        changed_rows = np.flatnonzero(direction)
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        patterns[leaving], basis_inverse[leaving] = entering, pivot_row

    for exhausted_index, pattern in _greedy_patterns(demand):
        pivot(exhausted_index, pattern)
    lower_bound = demand @ np.arange(1, capacity + 1) / capacity
    for _ in range(_PIVOTS_PER_SIZE * capacity):
        prices = basis_inverse.sum(axis=0)
        entering = find_best_pattern(prices)
        # Scaling prices so that no pattern's value exceeds 1 makes them dual feasible, which gives a lower bound.
        lower_bound = max(lower_bound, prices @ demand / max(prices @ entering, 1))
        if prices @ demand <= lower_bound * (1 + tolerance) + _NEGLIGIBLE_BINS:
            break
        direction = compute_direction(entering)
        candidate_rows = np.flatnonzero(direction > 1e-7)
        ratios = (
            np.maximum(basis_inverse[candidate_rows] @ demand, 0) + _EPSILON
        ) / direction[candidate_rows]
        pivot(candidate_rows[ratios.argmin()], entering)
    return patterns, np.maximum(basis_inverse @ demand, 0)


def find_best_pattern(prices: np.ndarray) -> np.ndarray:
    """Find the pattern with the highest total price by solving an unbounded knapsack with dynamic programming."""
    capacity = len(prices)
    piece_values = np.maximum(prices, 0)
    best_values = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        candidate_values = piece_values[:free_space] + best_values[free_space - 1 :: -1]
        last_piece[free_space] = piece = candidate_values.argmax()
        best_values[free_space] = candidate_values[piece]
    pattern = np.zeros(capacity, np.int64)
    free_space = capacity
    while free_space:
        piece = last_piece[free_space]
        pattern[piece] += prices[piece] > 0
        free_space -= piece + 1
    return pattern


def _greedy_patterns(demand: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield an initial basis as (exhausted size index, pattern) pairs, packing the largest remaining pieces first."""
    capacity = len(demand)
    remaining = demand.astype(float)
    is_active = demand > 0
    while is_active.any():
        pattern = np.zeros(capacity, np.int64)
        free_space = capacity
        while is_active[:free_space].any():
            piece = np.flatnonzero(is_active[:free_space])[-1]
            pattern[piece], free_space = divmod(free_space, piece + 1)
        used_indices = np.flatnonzero(pattern)
        exhausted_index = used_indices[
            np.argmin(remaining[used_indices] / pattern[used_indices])
        ]
        remaining -= pattern * remaining[exhausted_index] / pattern[exhausted_index]
        is_active[exhausted_index] = False
        yield exhausted_index, pattern


def _best_fit_decreasing(demand: np.ndarray) -> list[np.ndarray]:
    """Pack each piece, largest first, into the fullest bin it fits in, and return one pattern per bin."""
    capacity = len(demand)
    bins = []
    bins_by_free_space = [[] for _ in range(capacity + 1)]
    for size in np.repeat(np.arange(capacity, 0, -1), demand[::-1]).tolist():
        free_space = next(
            (
                free_space
                for free_space in range(size, capacity)
                if bins_by_free_space[free_space]
            ),
            capacity,
        )
        if free_space == capacity:
            bins.append(np.zeros(capacity, np.int64))
            bins_by_free_space[free_space].append(bins[-1])
        pattern = bins_by_free_space[free_space].pop()
        pattern[size - 1] += 1
        bins_by_free_space[free_space - size].append(pattern)
    return bins
