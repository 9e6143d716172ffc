"""Small NumPy and Arrow helpers for the code that runs inside Spark tasks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches into ones with about `limit` bytes of text in `column`; no text is divided."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        for start, stop in runs(sizes_to_offsets(sizes)[:-1] // limit):
            yield batch.slice(start, stop - start)


def split_batches_by_rows(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into ones of at most `n_rows`."""
    return (
        batch.slice(at, n_rows)
        for batch in batches
        for at in range(0, len(batch), n_rows)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by `key` between its values, and number each one's groups."""
    rest = None
    for batch in filter(len, batches):
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        numbers = batch[key].dictionary_encode().indices.to_numpy()
        if last := find_run_starts(numbers)[-1]:
            yield batch[:last], numbers[:last]
        rest = batch[last:]
    if rest is not None:
        yield rest, np.zeros(len(rest), int)


def text_udf(
    work: Callable[..., pa.Array], returns: str, limit: int = BATCH_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF of a text and further columns that hands `work` only `small_batches`."""

    def apply(text: pa.Array, *others: pa.Array) -> pa.Array:
        whole = pa.record_batch(
            [text, *others], ["text", *map(str, range(len(others)))]
        )
        return pa.concat_arrays(
            [work(*part.columns) for part in split_batches_by_bytes([whole], limit)]
        )

    apply.__name__ = work.__name__
    return arrow_udf(apply, returns)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values that looks random (the SplitMix64 finaliser)."""
    values = values.astype(np.uint64) + np.uint64(GOLDEN_RATIO_64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def count_hashes(
    owner: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`(owner, hash, count)` for the distinct hashes within each run of one owner."""
    ordered = hashes.copy()
    for start, stop in runs(owner):
        ordered[start:stop].sort()
    firsts = find_run_starts(owner, ordered)
    return owner[firsts], ordered[firsts], np.diff(firsts, append=len(owner))


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of the keys changes, the first position included."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def runs(key: np.ndarray) -> Iterator[tuple[int, int]]:
    """`(start, stop)` of each run of equal values."""
    return itertools.pairwise([*find_run_starts(key).tolist(), len(key)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The runs `start, start + 1, ...` of the given sizes, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Deal `values` out to lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The values of all lists, end to end."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list."""
    return pc.list_value_length(lists).to_numpy()


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers from each of `bounds` to the next."""
    return np.diff(sizes_to_offsets(values)[bounds])


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that are not null, end to end, and the offsets that divide them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `bytes_of`, without a copy."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Equally long arrays as the fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
