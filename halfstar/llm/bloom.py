"""Bounded-size Bloom filters for dropping rows that cannot match before a join.

Prefiltering never changes the result. Beyond a few hundred million keys the filter saturates and
passes most rows, leaving all of the work to the downstream join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, shiftrightunsigned, xxhash64

# A filter has between 2 ** 17 and 2 ** 23 cells of 64 bits, which is 1 to 64 MB.
FEWEST_CELL_BITS, MOST_CELL_BITS = 17, 23
BIT_SHIFTS = (16, 22, 28, 34)


def build_bloom_filter(hashes: DataFrame) -> np.ndarray:
    """Build the cells of a Bloom filter from a single-column DataFrame of hashes.

    The high bits of a hash select a cell, and the lower bits select which of its bits to set.
    """
    cell_bits = min(
        max((2 * hashes.count()).bit_length(), FEWEST_CELL_BITS), MOST_CELL_BITS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in BIT_SHIFTS
    )
    by_cell = hashes.toDF("hash").groupBy(shiftrightunsigned("hash", 64 - cell_bits))
    indices, bitmasks = by_cell.agg(bit_or(expr(mask_sql))).toArrow().columns
    cells = np.zeros(1 << cell_bits, np.uint64)
    cells[indices.to_numpy()] = bitmasks.to_numpy().view(np.uint64)
    return cells


def probe_bloom_filter(hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the filter might contain."""
    bitmasks = cells[(hashes >> (65 - len(cells).bit_length())).view(np.int64)]
    candidates = np.flatnonzero(bitmasks)
    for shift in BIT_SHIFTS:
        candidates = candidates[
            (bitmasks[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
        ]
    return candidates


def bloom_might_contain(df: DataFrame, column: str) -> Column:
    """Return a predicate for rows whose `column` value occurs in `df`, with few false positives."""
    cells = build_bloom_filter(df.select(xxhash64(column)))

    def may_match(hashes: pa.Array) -> pa.Array:
        matches = np.zeros(len(hashes), bool)
        matches[probe_bloom_filter(hashes.to_numpy().view(np.uint64), cells)] = True
        return pa.array(matches)

    return arrow_udf(may_match, "boolean")(xxhash64(column))
