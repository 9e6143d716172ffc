"""An inverted multi-index of unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and a cell is a pair of codewords. Two codebooks of `k`
codewords form a grid of `k * k` cells, whose distances are derived from the `2 k` codeword distances.

A vector is assigned to its nearest cell. The excess distance ("detour") of any cell is its squared
distance to the vector minus that of the assigned cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

KMEANS_ITERATIONS = 8
DISTANCES_PER_MATMUL = 1 << 20


class MultiIndex(NamedTuple):
    """The codebooks for the first and second subvectors, with one codeword per row."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_words: int, spacing: float, seed: int
    ) -> MultiIndex:
        """Train up to `n_words` codewords per subvector, more than `spacing` apart."""
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _train_codebook(half, n_words, spacing, rng)
                for half in _split_subvectors(sample)
            )
        )

    def meeting_detours(
        self, left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
    ) -> np.ndarray:
        """Return the excess distance of each `(left[i], right[j])` pair to its lower-id assigned cell."""
        excess_distances = self._half_detours(np.concatenate([left, right]))
        codes = [excess.argmin(axis=1) for excess in excess_distances]
        j = j + len(left)
        assigned_cells = self._cells(*codes)
        probe_idx, target_idx = np.where(
            assigned_cells[i] > assigned_cells[j], [i, j], [j, i]
        )
        return sum(
            excess[probe_idx, code[target_idx]]
            for excess, code in zip(excess_distances, codes)
        )

    def traverse(
        self, vectors: np.ndarray, max_excess: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield `(vector indices, cells)` with each vector's next nearest cell, up to `max_excess`.

        This is the multi-sequence algorithm. With both codebooks sorted by distance, the visited
        cells form a prefix of each row, and the next cell is the nearest one on that frontier.
        """
        excess_distances = self._half_detours(vectors)
        row_codes, column_codes = (
            np.argsort(excess, axis=1, kind="stable") for excess in excess_distances
        )
        row_excess, column_excess = (
            np.sort(excess, axis=1) for excess in excess_distances
        )
        column_excess = np.pad(column_excess, ((0, 0), (0, 1)), constant_values=np.inf)

        active = np.arange(len(vectors))
        next_column = np.zeros(row_excess.shape, np.intp)
        n_rows = 1
        while len(active):
            frontier = (
                row_excess[active, :n_rows]
                + column_excess[active[:, None], next_column[active, :n_rows]]
            )
            in_range = frontier.min(axis=1) <= min(max_excess, np.finfo(float).max)
            active = active[in_range]
            row = frontier.argmin(axis=1)[in_range]
            column = next_column[active, row]
            yield active, self._cells(
                row_codes[active, row], column_codes[active, column]
            )
            next_column[active, row] += 1
            n_rows = max(n_rows, row.max(initial=0) + 2)

    def _half_detours(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each codebook, the excess distance from every vector to every codeword."""
        distances = map(_relative_squared_distances, _split_subvectors(vectors), self)
        return [matrix - matrix.min(axis=1, keepdims=True) for matrix in distances]

    def _cells(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return rows * len(self.second) + columns


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _relative_squared_distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each point's squared norm."""
    return (words**2).sum(axis=1) - 2 * points @ words.T


def _train_codebook(
    points: np.ndarray, n_words: int, spacing: float, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means with a minimum centroid spacing, so duplicates do not spread over many cells."""
    words = _select_spaced_points(
        points[rng.permutation(len(points))], spacing, n_words
    )
    chunks = np.array_split(
        points, len(points) * len(words) // DISTANCES_PER_MATMUL + 1
    )
    for _ in range(KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [
                _relative_squared_distances(chunk, words).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.zeros(words.shape)
        sizes = np.bincount(nearest, minlength=len(words))
        np.add.at(sums, nearest, points)
        words = sums[sizes > 0] / sizes[sizes > 0, None]
    return _select_spaced_points(words, spacing, n_words)


def _select_spaced_points(points: np.ndarray, spacing: float, limit: int) -> np.ndarray:
    """Greedily select up to `limit` points, in order, that are more than `spacing` apart."""
    selected = np.empty((limit, points.shape[1]))
    n = 0
    for point in points:
        if n == limit:
            break
        if (np.linalg.norm(selected[:n] - point, axis=1) > spacing).all():
            selected[n], n = point, n + 1
    return selected[:n]
