"""Executor-side helpers to serialize rows into compressed shuffle chunks and rebuild user blocks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHUFFLE_BUFFER_BYTES = 48 << 20
ROWS_PER_SLICE = 1 << 13

CHUNK_SCHEMA = "target INT, source INT, data BINARY"
_CHUNK_ARROW_SCHEMA = pa.schema(
    {"target": pa.int32(), "source": pa.int32(), "data": pa.binary()}
)


class KeyIndex(NamedTuple):
    """A block's distinct user or movie ids, each row's index into them, and their lookup values."""

    ids: pa.Array
    of_row: np.ndarray
    values: pa.RecordBatch | None = None


class Block(NamedTuple):
    """The unordered rows of one partition of users."""

    number: int
    rows: pa.RecordBatch
    users: KeyIndex
    movies: KeyIndex | None

    def joined(self) -> Iterator[pa.RecordBatch]:
        """Yield batches of rows joined to their movie and user values, ordered by user index."""
        key_indexes = [
            index
            for index in (self.movies, self.users)
            if index and index.values is not None
        ]
        order = np.argsort(self.users.of_row)
        for start in range(0, len(order), ROWS_PER_SLICE):
            row_indices = order[start : start + ROWS_PER_SLICE]
            values = [
                index.values.take(index.of_row[row_indices]) for index in key_indexes
            ]
            yield _concat_columns([self.rows.take(row_indices), *values])


def partition_by_user(
    batches: Iterator[pa.RecordBatch], n_blocks: int, hot_keys: list
) -> Iterator[pa.RecordBatch]:
    """Hash-partition rows into blocks by user, salting hot users with the input partition id."""
    partition_id = TaskContext.get().partitionId()
    for batch in _coalesce_batches(batches):
        salt = partition_id * (find_key_positions(batch["user_id"], hot_keys) >= 0)
        yield from split_into_chunks(
            batch, (place(batch["user_id"], n_blocks) + salt) % n_blocks, partition_id
        )


def partition_table_by_key(
    batches: Iterator[pa.RecordBatch], n_targets: int, hot_keys: list, source: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition a table by its first column, replicating hot keys to every target."""
    for batch in _coalesce_batches(batches):
        hot_indices = np.flatnonzero(find_key_positions(batch[0], hot_keys) >= 0)
        targets = np.append(
            place(batch[0], n_targets), np.tile(np.arange(n_targets), len(hot_indices))
        )
        yield from split_into_chunks(
            pa.concat_batches([batch, batch.take(hot_indices.repeat(n_targets))]),
            targets,
            source,
        )


def split_into_chunks(
    batch: pa.RecordBatch, targets: np.ndarray, source: int
) -> Iterator[pa.RecordBatch]:
    """Yield one serialized chunk per non-empty target, preserving row order."""
    row_counts = np.bincount(targets)
    order = np.argsort(
        targets.astype(np.min_scalar_type(len(row_counts))), kind="stable"
    )
    for target, row_indices in enumerate(np.split(order, np.cumsum(row_counts))):
        if len(row_indices):
            yield pa.record_batch(
                [[target], [source], [_serialize_batch(batch.take(row_indices))]],
                schema=_CHUNK_ARROW_SCHEMA,
            )


def unpack(chunks: pa.Table, schema: pa.Schema | None = None) -> pa.RecordBatch:
    """Deserialize chunks into one batch, ordered by source. Empty input requires `schema`."""
    if not len(chunks):
        return pa.RecordBatch.from_pylist([], schema)
    data = chunks["data"]
    readers = (
        pa.BufferReader(data[i].as_buffer())
        for i in np.argsort(chunks["source"].to_numpy())
    )
    tables = (pq.ParquetFile(reader).read(use_threads=False) for reader in readers)
    return pa.concat_batches(
        [batch for table in tables for batch in table.to_batches()]
    )


def build_movie_requests(block_chunks: pa.Table, n_shards: int) -> pa.Table:
    """Build per-shard lookup requests for the movies rated in a block."""
    block_id = block_chunks["target"][0].as_py()
    movie_ids = _index_movies_by_shard(unpack(block_chunks)["movie_id"], n_shards).ids
    requests = pa.record_batch(
        {"movie_id": movie_ids, "block": np.full(len(movie_ids), block_id, np.int32)}
    )
    return pa.Table.from_batches(
        split_into_chunks(requests, place(movie_ids, n_shards), block_id),
        _CHUNK_ARROW_SCHEMA,
    )


def build_movie_responses(
    request_chunks: pa.Table, shard_chunks: pa.Table, schema: pa.Schema
) -> pa.Table:
    """Build one shard's response to each block: movie values in request order, without ids."""
    if not len(request_chunks):
        return _CHUNK_ARROW_SCHEMA.empty_table()
    shard_id = request_chunks["target"][0].as_py()
    requests = unpack(request_chunks)
    values = _lookup_values(requests["movie_id"], unpack(shard_chunks, schema))
    return pa.Table.from_batches(
        split_into_chunks(values, requests["block"].to_numpy(), shard_id),
        _CHUNK_ARROW_SCHEMA,
    )


def deserialize_block(
    block_chunks: pa.Table,
    lookup_chunks: pa.Table,
    n_shards: int,
    user_schemas: dict[int, pa.Schema],
) -> Block:
    """Build a block from its row chunks and the lookup chunks from movie shards and user tables."""
    rows = unpack(block_chunks)
    sources = lookup_chunks["source"].to_numpy()
    users, movies = distinct(rows["user_id"]), None
    if user_schemas:
        user_tables = (
            unpack(lookup_chunks.filter(sources == source), schema)
            for source, schema in user_schemas.items()
        )
        users = users._replace(
            values=_concat_columns(
                _lookup_values(users.ids, table) for table in user_tables
            )
        )
        lookup_chunks = lookup_chunks.filter(sources >= 0)
    if len(lookup_chunks):
        movies = _index_movies_by_shard(rows["movie_id"], n_shards)._replace(
            values=unpack(lookup_chunks)
        )
    return Block(block_chunks["target"][0].as_py(), rows, users, movies)


def distinct(keys: pa.Array) -> KeyIndex:
    """Dictionary-encode keys into their distinct values, including null, and per-row indices."""
    encoded = keys.dictionary_encode(null_encoding="encode")
    return KeyIndex(encoded.dictionary, encoded.indices.to_numpy().astype(np.intp))


def place(keys: pa.Array, n_targets: int) -> np.ndarray:
    """Hash each key to one of `n_targets` target partitions."""
    hashes = np.zeros(len(keys), np.uint64)
    hashes[np.asarray(keys.is_valid())] = pd.util.hash_array(
        np.asarray(keys.drop_null())
    )
    return (hashes % np.uint64(n_targets)).astype(np.min_scalar_type(n_targets))


def find_key_positions(keys: pa.Array, value_set: Iterable) -> np.ndarray:
    """Return each key's index in `value_set`, or -1 if absent. Nulls match each other."""
    return pc.index_in(keys, pa.array(value_set, keys.type)).fill_null(-1).to_numpy()


def to_numpy_columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Convert the columns of a batch to NumPy arrays, with NaN for null."""
    return [np.asarray(column) for column in batch.columns]


def sum_by_key(key_index: KeyIndex, columns: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Sum each array of per-row values by key."""
    return [
        np.bincount(key_index.of_row, column, len(key_index.ids)) for column in columns
    ]


def _index_movies_by_shard(movie_ids: pa.Array, n_shards: int) -> KeyIndex:
    """Index distinct movies sorted by shard and id, so their order is independent of row order."""
    ids, id_indices, _ = distinct(movie_ids)
    order = pc.array_sort_indices(ids).to_numpy()
    order = order[np.argsort(place(ids, n_shards)[order], kind="stable")]
    ranks = np.empty(len(order), np.intp)
    ranks[order] = np.arange(len(order))
    return KeyIndex(ids.take(order), ranks[id_indices])


def _lookup_values(ids: pa.Array, table: pa.RecordBatch) -> pa.RecordBatch:
    return table.remove_column(0).take(pc.index_in(ids, table[0]))


def _concat_columns(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name] for batch in batches for name in batch.column_names}
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= SHUFFLE_BUFFER_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(batch.columns, batch.column_names),
        sink,
        compression="zstd",
        use_dictionary=[
            field.name for field in batch.schema if pa.types.is_string(field.type)
        ],
        use_byte_stream_split=[
            f.name for f in batch.schema if pa.types.is_integer(f.type)
        ],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
