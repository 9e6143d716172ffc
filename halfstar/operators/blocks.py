"""Partition ratings into user blocks to join movie and user tables too large to broadcast.

A regular join with both tables shuffles every rating twice, and an iterative fit repeats this on
every iteration. Here the ratings are shuffled once, by user, in compressed chunks. Movies are
hash-partitioned into shards, and each shard sends a block only the values of the movies rated in it.

To handle skew, the few hot users whose rows would overflow a block are spread over many blocks.
"""

from __future__ import annotations

import contextlib
import functools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql.functions import col, isnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from halfstar.operators.chunks import (
    CHUNK_SCHEMA,
    ROWS_PER_SLICE,
    Block,
    KeyIndex,
    build_movie_responses,
    split_into_chunks,
    partition_by_user,
    partition_table_by_key,
    distinct,
    to_numpy_columns,
    deserialize_block,
    place,
    find_key_positions,
    build_movie_requests,
    sum_by_key,
    unpack,
)
from halfstar.operators.joins import (
    LookupSpec,
    key_bucket,
    lookup_join,
    lookup_join_all,
)
from halfstar.operators.rows import union_by_name
from halfstar.runtime import fits_broadcast, materialize

# Per-block limits on the number of rows, and on the number of values after joining.
ROWS_PER_BLOCK = 1 << 22
VALUES_PER_BLOCK = 48 << 20
SMALLEST_BLOCK = 50_000

# Maps (rows, movie or user values, each row's index into those values) to the terms to sum by key.
RowTermsFn = Callable[
    [pa.RecordBatch, list[np.ndarray], np.ndarray], Iterable[np.ndarray]
]
# Maps the per-key sums of those terms to per-key values.
SolveFn = Callable[[list[np.ndarray]], list[np.ndarray]]
UserFitFn = Callable[[Block], list[np.ndarray]]


class UserBlocks:
    """Rows partitioned by `user_id` into blocks sized to fit `width` extra values per row.

    Lookup tables must have the key as their first column and one row per key. Null is treated as a
    regular key. Pass `skew_stats` to reuse a precomputed `find_hot_users` result for the rows.
    """

    def __init__(
        self, df: DataFrame, width: int, skew_stats: tuple[int, list] | None = None
    ):
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        max_block_rows = min(
            ROWS_PER_BLOCK, VALUES_PER_BLOCK / (len(df.columns) + width)
        )

        def choose_block_count(n_rows: int) -> int:
            rounded_count = (
                math.ceil(n_rows / max_block_rows / parallelism) * parallelism
            )
            return max(1, min(rounded_count, n_rows // SMALLEST_BLOCK))

        n_rows, hot_users = skew_stats or find_hot_users(
            df, lambda n: n / choose_block_count(n) / 2 + SMALLEST_BLOCK
        )
        n_blocks = choose_block_count(n_rows)
        self.rows = df
        self.n_blocks = n_blocks
        self.busy = hot_users
        self._busy_rows = df.where(is_user_in(hot_users))
        self._chunks = self._deliver(
            df.mapInArrow(
                lambda batches: partition_by_user(batches, n_blocks, hot_users),
                CHUNK_SCHEMA,
            )
        )

    @contextlib.contextmanager
    def kept(self) -> Iterator[UserBlocks]:
        """Persist the blocks to executor disk within the context, for reuse by iterative fits."""
        cached_dfs = self._chunks, self._requests
        if self.busy:
            self._busy_rows = materialize(self._busy_rows)
        try:
            for df in cached_dfs:
                # Spark only knows a cached table's partitioning once the cache is populated.
                df.persist(StorageLevel.DISK_ONLY).count()
            yield self
        finally:
            for df in reversed(cached_dfs):
                df.unpersist()

    def visit(
        self,
        func: Callable[[Block], Iterable[Sequence]],
        schema: StructType | str,
        movies: DataFrame | None = None,
        *user_tables: DataFrame,
    ) -> DataFrame:
        """Apply `func` to each block, with the block's values from the lookup tables attached.

        At least one lookup table is required. `func` must yield lists of columns matching `schema`.
        """
        n_blocks = self.n_blocks
        lookup_chunks = []
        user_schemas = {}
        if movies is not None:
            movie_shards, movie_schema = self._deal_table(movies, [], 0)
            cogrouped = _cogroup_by_target(self._requests, self._deliver(movie_shards))
            lookup_chunks.append(
                cogrouped.applyInArrow(
                    lambda requests, shard: build_movie_responses(
                        requests, shard, movie_schema
                    ),
                    CHUNK_SCHEMA,
                )
            )
        # Movie shards use non-negative source ids, and user tables use negative ones.
        for source, table in enumerate(user_tables, start=-len(user_tables)):
            user_chunks, user_schemas[source] = self._deal_table(
                table, self.busy, source
            )
            lookup_chunks.append(user_chunks)

        def process_block(
            block_chunks: pa.Table, received_chunks: pa.Table
        ) -> Iterable[Sequence]:
            return func(
                deserialize_block(block_chunks, received_chunks, n_blocks, user_schemas)
            )

        return _apply_cogrouped(
            self._chunks,
            self._deliver(union_by_name(*lookup_chunks)),
            process_block,
            schema,
        )

    def join(self, movies: DataFrame | None, *user_tables: DataFrame) -> DataFrame:
        """Left join the rows with the movie and user tables. Unmatched keys get nulls."""
        value_fields = [
            f
            for table in (movies, *user_tables)
            if table is not None
            for f in table.schema[1:]
        ]
        schema = StructType([*self.rows.schema, *value_fields])
        return self.visit(
            lambda block: (batch.columns for batch in block.joined()),
            schema,
            movies,
            *user_tables,
        )

    def user_fit(
        self, movies: DataFrame, terms: RowTermsFn, solve: SolveFn
    ) -> UserFitFn:
        """Return a function that fits the user values of a block visited with `movies`."""
        hot_users = self.busy
        hot_user_sums = self._sums_of_busy_users(movies, terms)

        def fit_users(block: Block) -> list[np.ndarray]:
            row_terms = terms(
                block.rows, to_numpy_columns(block.movies.values), block.movies.of_row
            )
            sums = sum_by_key(block.users, row_terms)
            hot_indices = find_key_positions(block.users.ids, hot_users)
            for local_sums, global_sums in zip(sums, hot_user_sums):
                local_sums[hot_indices >= 0] = global_sums[
                    hot_indices[hot_indices >= 0]
                ]
            return solve(sums)

        return fit_users

    def user_values(
        self, movies: DataFrame, fit_users: UserFitFn, value_cols: Sequence[str]
    ) -> DataFrame:
        """Return `[user_id, *value_cols]` from the first `len(value_cols)` outputs of `fit_users`."""
        schema = self._schema("user_id", value_cols)
        users = self.visit(
            lambda b: [[b.users.ids, *fit_users(b)[: len(value_cols)]]], schema, movies
        )
        # Deduplicate hot users, which are returned by every block that holds some of their rows.
        return users.dropDuplicates(["user_id"]) if self.busy else users

    def movie_values(
        self,
        movies: DataFrame,
        fit_users: UserFitFn,
        terms: RowTermsFn,
        solve: SolveFn,
        value_cols: Sequence[str],
    ) -> DataFrame:
        """Fit `[movie_id, *value_cols]` against the user values, without shuffling user values."""
        n_blocks = self.n_blocks

        def compute_partial_sums(block: Block) -> Iterable[Sequence]:
            sums = sum_by_key(
                block.movies, terms(block.rows, fit_users(block), block.users.of_row)
            )
            sums = pa.record_batch({str(i): column for i, column in enumerate(sums)})
            return (
                chunk.columns
                for chunk in split_into_chunks(
                    sums, place(block.movies.ids, n_blocks), block.number
                )
            )

        def merge_and_solve(requests: pa.Table, sums: pa.Table) -> Iterable[Sequence]:
            movie_index = distinct(unpack(requests)["movie_id"])
            return [
                [
                    movie_index.ids,
                    *solve(sum_by_key(movie_index, to_numpy_columns(unpack(sums)))),
                ]
            ]

        partial_sums = self._deliver(
            self.visit(compute_partial_sums, CHUNK_SCHEMA, movies)
        )
        return _apply_cogrouped(
            self._requests,
            partial_sums,
            merge_and_solve,
            self._schema("movie_id", value_cols),
        )

    @functools.cached_property
    def _requests(self) -> DataFrame:
        n_blocks = self.n_blocks

        def build_requests(block_chunks: pa.Table) -> pa.Table:
            return build_movie_requests(block_chunks, n_blocks)

        return self._deliver(
            self._chunks.groupBy("target").applyInArrow(build_requests, CHUNK_SCHEMA)
        )

    def _deliver(self, chunks: DataFrame) -> DataFrame:
        return chunks.repartitionById(self.n_blocks, "target")

    def _deal_table(
        self, table: DataFrame, hot_keys: list, source: int
    ) -> tuple[DataFrame, pa.Schema]:
        n_blocks, key = self.n_blocks, table.columns[0]
        table = table.withColumn(key, col(key).cast(self.rows.schema[key].dataType))
        chunks = table.mapInArrow(
            lambda batches: partition_table_by_key(batches, n_blocks, hot_keys, source),
            CHUNK_SCHEMA,
        )
        return chunks, to_arrow_schema(table.schema)

    def _schema(self, key: str, value_cols: Sequence[str]) -> StructType:
        return StructType(
            [
                self.rows.schema[key],
                *(StructField(name, DoubleType()) for name in value_cols),
            ]
        )

    def _sums_of_busy_users(
        self, movies: DataFrame, terms: RowTermsFn
    ) -> Sequence[np.ndarray]:
        hot_users = self.busy
        value_cols = movies.columns[1:]
        if not hot_users:
            return []

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                row_terms = terms(
                    batch,
                    to_numpy_columns(batch.select(value_cols)),
                    np.arange(len(batch)),
                )
                sums = np.ravel(
                    sum_by_key(
                        KeyIndex(
                            hot_users, find_key_positions(batch["user_id"], hot_users)
                        ),
                        row_terms,
                    )
                )
                yield pa.record_batch({"slot": np.arange(len(sums)), "part": sums})

        joined = lookup_join(self._busy_rows, movies, "movie_id")
        totals = (
            joined.mapInArrow(compute_partial_sums, "slot BIGINT, part DOUBLE")
            .groupBy("slot")
            .sum("part")
        )
        return np.reshape(
            [total for _, total in sorted(totals.collect())], (-1, len(hot_users))
        )


def lookup_by_user(df: DataFrame, lookups: Sequence[LookupSpec]) -> DataFrame:
    """Join like `lookup_join_all`, but share one shuffle between the user and movie lookups.

    Lookup tables must have one row per key. Every column of `df` is shuffled, so select only the
    required columns first.
    """
    tables_by_key = {
        lookup.on: lookup.table
        for lookup in lookups
        if lookup.on in ("user_id", "movie_id")
    }
    large_tables = {
        key: table for key, table in tables_by_key.items() if not fits_broadcast(table)
    }
    if (
        not large_tables
        or "user_id" not in df.columns
        or fits_broadcast(df.select(*large_tables))
    ):
        return lookup_join_all(df, lookups)
    blocks = UserBlocks(
        df, width=sum(len(table.columns) for table in large_tables.values())
    )
    remaining_lookups = [
        lookup for lookup in lookups if lookup.table not in large_tables.values()
    ]
    return lookup_join_all(
        blocks.join(large_tables.pop("movie_id", None), *large_tables.values()),
        remaining_lookups,
    )


def find_hot_users(
    df: DataFrame, threshold_fn: Callable[[int], float]
) -> tuple[int, list]:
    """Return the total row count and the users with more than `threshold_fn(total)` rows."""
    bucket = key_bucket("user_id")
    bucket_ids, bucket_sizes = df.groupBy(bucket).count().toArrow().to_pydict().values()
    threshold = threshold_fn(sum(bucket_sizes))
    hot_buckets = [
        bucket_id
        for bucket_id, size in zip(bucket_ids, bucket_sizes)
        if size > threshold
    ]
    hot_users = (
        df.where(bucket.isin(hot_buckets))
        .groupBy("user_id")
        .count()
        .where(col("count") > threshold)
    )
    return sum(bucket_sizes), (
        [user_id for user_id, _ in hot_users.collect()] if hot_buckets else []
    )


def is_user_in(user_ids: list) -> Column:
    """Return a predicate matching `user_id` against a short list of ids, which may include null."""
    matches_non_null = col("user_id").isin(
        [user_id for user_id in user_ids if user_id is not None]
    )
    return (
        matches_non_null | isnull("user_id") if None in user_ids else matches_non_null
    )


def _cogroup_by_target(left: DataFrame, right: DataFrame) -> PandasCogroupedOps:
    return left.groupBy("target").cogroup(right.groupBy("target"))


def _apply_cogrouped(
    left: DataFrame, right: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Cogroup two chunk tables by `target` and apply `func` to each group with rows in `left`."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = StructType([StructField(field.name, field.dataType) for field in fields])
    arrow_schema = to_arrow_schema(schema)

    def process_group(left_chunks: pa.Table, right_chunks: pa.Table) -> pa.Table:
        outputs = func(left_chunks, right_chunks) if len(left_chunks) else []
        tables = [
            pa.Table.from_arrays(list(columns), schema=arrow_schema)
            for columns in outputs
        ]
        pa.default_memory_pool().release_unused()
        batches = [
            batch for table in tables for batch in table.to_batches(ROWS_PER_SLICE)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return _cogroup_by_target(left, right).applyInArrow(process_group, schema)
