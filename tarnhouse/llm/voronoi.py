"""Voronoi partitioning for a metric-space Jaccard similarity join, as a single step or recursively within a task.

A *cell* is a group of members to search for links (matching pairs), either as a self-join or between its left and
right sides. Pivots partition a cell into Voronoi regions. By the triangle inequality, a member can match into
another region only if its distance to that region's pivot exceeds the distance to its own by at most twice the
distance threshold. Such members are replicated to the window between the two regions. Regions and windows are
themselves cells, and every candidate pair belongs to exactly one of them (Jacox and Samet, 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tarnhouse.llm.arrays import RaggedArray, mix

# A member's join side. CLIQUE members are already known to match each other.
BOTH, LEFT, RIGHT, CLIQUE = range(4)

N_PIVOTS = 8
_LEAF_PAIRS = 64
# Stop recursing when a split retains more than this fraction of the pairs, as it prunes too little.
_MAX_SPLIT_COST_RATIO = 0.75
# Ensures rounding errors can only widen a window or shrink a clique.
_EPSILON = 1e-9
_MATRIX_ENTRIES = 1 << 21


class Cell(NamedTuple):
    members: np.ndarray
    sides: np.ndarray

    @property
    def n_pairs(self) -> int:
        """Number of pairwise comparisons still required."""
        n_both, n_left, n_right, _ = np.bincount(self.sides, minlength=4).tolist()
        return n_both * (n_both - 1) // 2 + n_left * n_right


@dataclass(frozen=True)
class JaccardSpace:
    """Non-empty `sets`, where two sets match if their Jaccard similarity is at least `percent` percent.

    Pairs whose sorted `claims` overlap are compared elsewhere and are not reported here.
    """

    sets: RaggedArray
    claims: RaggedArray
    percent: int

    def links(self, cell: Cell) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each matching pair in a cell exactly once, as arrays of left and right members."""
        if cell.n_pairs > _LEAF_PAIRS:
            sample_keys = mix(cell.members + len(cell.members) * len(self.sets))
            partitions = self.divide(
                cell, cell.members[np.argsort(sample_keys)[:N_PIVOTS]]
            ).values()
            if (
                sum(partition.n_pairs for partition in partitions)
                <= _MAX_SPLIT_COST_RATIO * cell.n_pairs
            ):
                for partition in partitions:
                    yield from self.links(partition)
                return
        if cell.n_pairs or cell.sides[0] == CLIQUE:
            yield self._compare(cell)

    def divide(self, cell: Cell, candidates: np.ndarray) -> dict[tuple[int, ...], Cell]:
        """Partition a cell around pivots from `candidates` and return the non-empty regions and windows by key.

        Assignment depends only on the member and the candidates, so tasks can partition parts of a cell independently.
        """
        max_distance = 1 - self.percent / 100
        pivots = self._spread(candidates, max_distance)
        distances = self.distances(cell.members, pivots)
        regions = distances.argmin(axis=1)
        is_near = (
            distances
            <= distances.min(axis=1, keepdims=True) + 2 * max_distance + _EPSILON
        )

        partitions: dict[tuple[int, ...], list[tuple[np.ndarray, int]]] = {}
        for region, side in sorted(set(zip(regions.tolist(), cell.sides.tolist()))):
            indices = np.flatnonzero((regions == region) & (cell.sides == side))
            for neighbour in np.flatnonzero(is_near[indices].any(axis=0)).tolist():
                members = cell.members[indices[is_near[indices, neighbour]]]
                if side == BOTH and neighbour == region:
                    in_clique_radius = (
                        distances[indices, region] <= max_distance / 2 - _EPSILON
                    )
                    for index, partition in enumerate(
                        self._settle(members, pivots[region], in_clique_radius)
                    ):
                        partitions[region, region, index] = partition
                elif side == LEFT or (side == BOTH and region < neighbour):
                    partitions.setdefault((region, neighbour), []).append(
                        (members, LEFT)
                    )
                else:
                    partitions.setdefault((neighbour, region), []).append(
                        (members, RIGHT)
                    )
        cells = {key: _build_cell(partition) for key, partition in partitions.items()}
        return {
            key: partition for key, partition in cells.items() if len(partition.members)
        }

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_shared, n_union = self._overlaps(left, right)
        return 1 - n_shared / n_union

    def _settle(
        self, region: np.ndarray, pivot: int, in_clique_radius: np.ndarray
    ) -> list[list[tuple[np.ndarray, int]]]:
        """Split off a core that needs no internal comparisons, keeping the cost of large duplicate groups linear.

        Members within half the distance threshold of the pivot all match each other, and members that share the
        pivot's first claim are all compared elsewhere.
        """
        claims = self.claims.take(region)
        pivot_claims = self.claims[pivot]
        if len(pivot_claims):
            in_core = claims.where(claims.values == pivot_claims[0]).sizes > 0
        else:
            in_core = in_clique_radius & (claims.sizes == 0)
        core, rest = region[in_core], region[~in_core]
        return [
            [(rest, BOTH)],
            [(core, LEFT), (rest, RIGHT)],
            [(core[:0] if len(pivot_claims) else core, CLIQUE)],
        ]

    def _spread(self, candidates: np.ndarray, max_distance: float) -> np.ndarray:
        """Select pivots, skipping any so close to an earlier pivot that their window would contain both regions."""
        is_separated = self.distances(candidates, candidates) > 2 * max_distance
        selected = []
        for index in range(len(candidates)):
            if is_separated[index, selected].all():
                selected.append(index)
        return candidates[selected]

    def _compare(self, cell: Cell) -> tuple[np.ndarray, np.ndarray]:
        left = cell.members[cell.sides != RIGHT]
        right = cell.members[cell.sides != LEFT]
        is_match = intersection_sizes(self.claims, left, right) == 0
        if cell.sides[0] in (BOTH, CLIQUE):
            is_match &= left[:, None] < right
        if cell.sides[0] != CLIQUE and is_match.any():
            n_shared, n_union = self._overlaps(left, right)
            is_match &= 100 * n_shared >= self.percent * n_union
        rows, columns = np.nonzero(is_match)
        return left[rows], right[columns]

    def _overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_shared = intersection_sizes(self.sets, left, right)
        bounds = self.sets.bounds
        return (
            n_shared,
            np.add.outer(
                bounds[left + 1] - bounds[left], bounds[right + 1] - bounds[right]
            )
            - n_shared,
        )


def _build_cell(groups: list[tuple[np.ndarray, int]]) -> Cell:
    members, sides = zip(*groups)
    return Cell(
        np.concatenate(members), np.repeat(sides, [len(group) for group in members])
    )


def intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the `left` and `right` rows by multiplying incidence matrices."""
    sizes = np.zeros((len(left), len(right)), np.int64)
    rows, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    selected = sets.take(rows)
    if not len(selected.values):
        return sizes
    order = np.argsort(selected.values)
    ordered = selected.values[order]
    postings = RaggedArray(
        selected.owners()[order],
        np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])),
    )
    # Keep only values that occur in multiple rows, including at least one on each side.
    is_shared = postings.sizes > 1
    for side in (left, right):
        if len(side) < len(rows):
            is_shared &= np.logical_or.reduceat(
                np.isin(rows, side)[postings.values], postings.bounds[:-1]
            )
    postings = postings.take(np.flatnonzero(is_shared))
    row_indices = postings.values
    columns = postings.owners()
    width = max(_MATRIX_ENTRIES // len(rows), 1)
    for first_column in range(0, len(postings), width):
        start, end = np.searchsorted(columns, [first_column, first_column + width])
        incidence = np.zeros(
            (len(rows), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[row_indices[start:end], columns[start:end] - first_column] = 1
        sizes += (
            incidence[inverse[: len(left)]] @ incidence[inverse[len(left) :]].T
        ).astype(np.int64)
    return np.where(left[:, None] == right, selected.sizes[inverse[len(left) :]], sizes)
