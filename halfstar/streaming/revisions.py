"""Convert a stream of ratings into a changelog of inserts and retractions.

The state store holds the current rating for each user-movie pair, so a superseded rating can be
retracted without reading a stored table. Downstream aggregations need no per-user state.

Each state key costs a round trip to the Python worker. Pairs are therefore hashed into shards, and
each shard's ratings are transferred and stored as a single packed array.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from halfstar.sources.tables import USER_MOVIE_KEY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_SHARDS = 1 << 12
BATCHES_PER_PACK = 100

CHANGELOG_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, ts BIGINT, rating DOUBLE, weight BIGINT"
)
_CHANGE_DTYPE = np.dtype(
    [
        *((name, "<i8") for name in (*USER_MOVIE_KEY, "ts")),
        ("rating", "<f8"),
        ("weight", "i1"),
    ]
)
_PACKED_SCHEMA = "packed BINARY"


def build_rating_changelog(ratings: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Emit `CHANGELOG_SCHEMA` rows: weight 1 for a new current rating, -1 for the one it replaces.

    The current rating is the latest one, with ties broken by the highest rating. Duplicate and
    stale ratings emit nothing. A batch rewrites every shard it changes, so use more shards for a
    long history with small batches. `n_shards` must not change across restarts of a stream.
    """
    shard = pmod(xxhash64(*USER_MOVIE_KEY), lit(n_shards)).alias("shard")
    packed_ratings = ratings.select(shard, *USER_MOVIE_KEY, "ts", "rating").mapInArrow(
        _pack_by_shard, f"shard LONG, {_PACKED_SCHEMA}"
    )
    by_shard = packed_ratings.groupBy("shard")
    packed_changes = by_shard.transformWithState(
        _RatingChangelogProcessor(),
        _PACKED_SCHEMA,
        outputMode="append",
        timeMode="none",
    )
    return packed_changes.mapInArrow(_unpack_changes, CHANGELOG_SCHEMA)


def _pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each chunk of batches into one row per shard, keeping the latest rating per pair."""
    while chunk := list(itertools.islice(batches, BATCHES_PER_PACK)):
        table = pa.Table.from_batches(chunk)
        ratings = np.ones(len(table), _CHANGE_DTYPE)
        for name in table.column_names[1:]:
            ratings[name] = table[name].to_numpy()
        shards, latest_idx = table["shard"].to_numpy(), np.flatnonzero(
            _current_rating_mask(ratings)
        )
        latest_idx = latest_idx[np.argsort(shards[latest_idx])]
        shards, offsets = np.unique(shards[latest_idx], return_index=True)
        payloads = [
            group.tobytes() for group in np.split(ratings[latest_idx], offsets)[1:]
        ]
        yield pa.record_batch(
            [shards, pa.array(payloads, pa.binary())], ["shard", "packed"]
        )


def _unpack_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        changes = np.frombuffer(b"".join(batch["packed"].to_pylist()), _CHANGE_DTYPE)
        columns = {name: changes[name].copy() for name in _CHANGE_DTYPE.names}
        yield pa.record_batch(columns | {"weight": changes["weight"].astype(np.int64)})


def _current_rating_mask(ratings: np.ndarray) -> np.ndarray:
    """Return a mask of each pair's latest rating. Ties go to the highest, then the last index."""
    order = np.lexsort([ratings[name] for name in ("rating", "ts", *USER_MOVIE_KEY)])
    users, movies = (ratings[name][order] for name in USER_MOVIE_KEY)
    is_current = np.ones(len(ratings), bool)
    is_current[order[:-1]] = (users[:-1] != users[1:]) | (movies[:-1] != movies[1:])
    return is_current


class _RatingChangelogProcessor(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self._current = handle.getValueState("current", _PACKED_SCHEMA)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        incoming, (stored,) = b"".join(
            row.packed for row in rows
        ), self._current.get() or (b"",)
        # Put stored ratings last so that they take precedence over incoming duplicates.
        ratings = np.frombuffer(incoming + stored, _CHANGE_DTYPE)
        is_current = _current_rating_mask(ratings)
        is_new = np.arange(len(ratings)) < len(incoming) // _CHANGE_DTYPE.itemsize
        if (is_changed := is_current == is_new).any():
            self._current.update((ratings[is_current].tobytes(),))
            changes = ratings[is_changed]
            changes["weight"] = np.where(is_new[is_changed], 1, -1)
            yield Row(packed=changes.tobytes())
