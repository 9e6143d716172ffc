"""Quantised sketches of unit vectors, for similarity prefiltering without false negatives.

A sketch stores every fourth dimension as an int8. Dropping dimensions and clipping can only reduce
the distance between two vectors, and rounding changes each difference by at most 1. The distance
between two sketches therefore gives a lower bound on the distance between their vectors.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import texts_to_buffers, buffers_to_texts

STRIDE = 4

# Quantisation steps per RMS component magnitude, so an int8 covers about four times that value.
QUANTISATION_STEPS = 32


class Sketcher(NamedTuple):
    """Builds and compares sketches of unit vectors with `width` dimensions."""

    width: int

    @property
    def n_bytes(self) -> int:
        """The size of one sketch in bytes."""
        return math.ceil(self.width / STRIDE)

    @property
    def scale(self) -> float:
        """The scale factor from vector distances to sketch distances."""
        return QUANTISATION_STEPS * math.sqrt(self.width)

    def pack(self, unit_vectors: np.ndarray) -> pa.Array:
        """Encode each row as a binary sketch."""
        quantised = (
            np.rint(unit_vectors[:, ::STRIDE] * self.scale)
            .clip(-127, 127)
            .astype(np.int8)
        )
        offsets = self.n_bytes * np.arange(len(unit_vectors) + 1)
        return buffers_to_texts(quantised.ravel(), offsets).cast(pa.binary())

    def unpack(self, sketches: pa.Array) -> np.ndarray:
        """Decode binary sketches into a matrix with one row per sketch."""
        return (
            texts_to_buffers(sketches)[0]
            .view(np.int8)
            .reshape(-1, self.n_bytes)
            .astype(float)
        )

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Compare unpacked sketches pairwise; False guarantees a similarity below `min_cosine`."""
        max_distance = self.scale * math.sqrt(2 - 2 * min_cosine) + math.sqrt(
            self.n_bytes
        )
        squared_distances = (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        )
        return squared_distances <= math.ceil(max_distance**2)
