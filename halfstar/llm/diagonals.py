"""Align two tokenisations of the same bytes by skipping along diagonals.

Each tokenisation is given as its token end offsets. While `a[i + k] == b[j + k]`, tokens match one
to one at the index shift `j - i`. Such a run is measured by galloping (comparing slices of doubling
length) and then skipped. The mismatched group after it is scanned token by token until both sides
share a boundary again, which gives the next shift.

A batch is split into lanes at shared boundaries, and each step is vectorised across all lanes.
"""

from __future__ import annotations

import numpy as np

from halfstar.llm.arrays import sizes_to_offsets

# A path has one opcode per pair of overlapping tokens, indicating which token ends first.
A_ENDS, B_ENDS, BOTH_END = b"ab="

TOKENS_PER_LANE = 64


def find_alignment_path(
    a: np.ndarray, b: np.ndarray, tokens_per_lane: int = TOKENS_PER_LANE
) -> np.ndarray:
    """Return the path aligning two strictly increasing end offset arrays with equal last values."""
    if not len(a):
        return np.zeros(0, np.uint8)
    n_overlaps = np.ones(len(a), np.int32)
    last_ops = np.full(len(a), BOTH_END, np.uint8)
    i, j = _find_lane_starts(a, b, tokens_per_lane)
    stop = np.append(i[1:], len(a))
    while len(i):
        run_lengths = common_run_lengths(a, b, i, j, stop - i)
        is_active = i + run_lengths < stop
        i = (i + run_lengths)[is_active]
        j = (j + run_lengths)[is_active]
        stop = stop[is_active]

        unaligned = np.arange(len(i))
        while len(unaligned):
            delta = a[i[unaligned]] - b[j[unaligned]]
            a_ends_first = unaligned[delta < 0]
            b_ends_first = unaligned[delta > 0]
            last_ops[i[a_ends_first]] = A_ENDS
            n_overlaps[i[b_ends_first]] += 1
            i[a_ends_first] += 1
            j[b_ends_first] += 1
            unaligned = unaligned[delta != 0]

    offsets = sizes_to_offsets(n_overlaps)
    path = np.full(offsets[-1], B_ENDS, np.uint8)
    path[offsets[1:] - 1] = last_ops
    return path


def common_run_lengths(
    a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return each lane's common prefix length of `a[i:]` and `b[j:]`, capped at its `limit`."""
    lengths = np.zeros(len(i), np.int64)
    active_lanes = np.arange(len(i))
    width = 4
    while len(active_lanes):
        lookahead = lengths[active_lanes] + np.arange(width)[:, None]
        matches = a.take(i[active_lanes] + lookahead, mode="clip") == b.take(
            j[active_lanes] + lookahead, mode="clip"
        )
        matches = np.logical_and.accumulate(matches)
        lengths[active_lanes] += matches.sum(axis=0)
        active_lanes = active_lanes[
            matches[-1] & (lengths[active_lanes] < limit[active_lanes])
        ]
        width *= 2
    return np.minimum(lengths, limit)


def linked_token_positions(path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the two overlapping tokens for each opcode in a path."""
    return sizes_to_offsets(path != B_ENDS)[:-1], sizes_to_offsets(path != A_ENDS)[:-1]


def group_end_masks(path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask per side of the tokens that end on a boundary shared with the other side."""
    return path[path != B_ENDS] == BOTH_END, path[path != A_ENDS] == BOTH_END


def _find_lane_starts(
    a: np.ndarray, b: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    i = np.arange(stride, len(a), stride)
    j = np.searchsorted(b, a[i - 1]) + 1
    is_shared_boundary = a[i - 1] == b[j - 1]
    return np.append(0, i[is_shared_boundary]), np.append(0, j[is_shared_boundary])
