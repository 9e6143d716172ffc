"""Shifted Hilbert curves over random projections of vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

N_AXES = 16
MAX_SHIFT = 0.5


class HilbertCurves(NamedTuple):
    """A set of curves, each with a projection onto a few standardised axes and a per-axis shift.

    Indexed vectors get an extra component that brings their norm to `longest`, and queries are
    scaled to the same norm. This reduces maximum inner product search to nearest-neighbour search
    (Bachrach et al., 2014), which suits a locality-preserving space-filling curve.
    """

    longest: float
    projections: np.ndarray
    centres: np.ndarray
    shifts: np.ndarray

    @classmethod
    def draw(
        cls, sample: np.ndarray, max_norm: float, n_curves: int, seed: int
    ) -> HilbertCurves:
        """Generate random curves whose grids are centred on a sample of the indexed vectors."""
        rng = np.random.default_rng(seed)
        points = _project_to_sphere(sample, np.zeros(len(sample), bool), max_norm)
        projections = np.linalg.qr(
            rng.standard_normal((n_curves, points.shape[1], N_AXES))
        ).Q
        projections /= np.maximum(
            (points @ projections).std(axis=1, keepdims=True), 1e-9
        )
        centres = (points @ projections).mean(axis=1, keepdims=True)
        return cls(
            max_norm, projections, centres, rng.uniform(0, MAX_SHIFT, centres.shape)
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert key on each curve as bytes, ordered by curve, then vector."""
        projected = (
            _project_to_sphere(vectors, is_query, self.longest) @ self.projections
            - self.centres
        )
        # Approximate the normal CDF so that points are spread evenly across the cells.
        uniform = (1 + np.tanh(0.85 * projected)) / 2
        cells = np.nan_to_num(256 * (uniform + self.shifts) / (1 + MAX_SHIFT))
        return hilbert_keys(cells.astype(np.uint8).reshape(-1, cells.shape[-1]))


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Return the big-endian Hilbert index of each row of 8-bit coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    level_bits = [np.uint8(1 << level) for level in range(7, 0, -1)]
    for bit in level_bits:
        for axis in axes:
            should_invert = (axis & bit) != 0
            swap_mask = np.where(
                should_invert, np.uint8(0), (axes[0] ^ axis) & (bit - 1)
            )
            axes[0] ^= np.where(should_invert, bit - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_masks = [np.where(axes[-1] & bit, bit - 1, np.uint8(0)) for bit in level_bits]
    axes ^= np.bitwise_xor.reduce(flip_masks)
    bit_planes = np.unpackbits(axes.T[:, None, :], axis=1)
    return np.packbits(bit_planes.reshape(len(cells), -1), axis=1)


def _project_to_sphere(
    vectors: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    scale = np.maximum(np.where(is_query, norms, max_norm), np.finfo(float).tiny)
    extra_component = np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))
    return np.column_stack([vectors / scale[:, None], extra_component])
