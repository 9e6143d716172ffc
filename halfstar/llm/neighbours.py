"""Approximate maximum inner product search using shifted Hilbert curves.

Spark range-partitions vectors and queries by their keys on several curves (Liao, Lopez and
Leutenegger, 2001). On each curve, a query is scored exactly against the vectors within a window on
either side of it, and the top results from all curves are merged.

The required window size depends on the data: small for clustered vectors, and a sizeable fraction
of all rows for unstructured ones. A sample of the queries is therefore answered by brute force, and
the window is set just large enough to reach the target recall on that sample.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from halfstar.llm.arrays import split_batches_by_rows, ranges
from halfstar.llm.curves import HilbertCurves
from halfstar.operators.joins import lookup_join
from halfstar.runtime import literal_table, materialize

# Sample sizes for centring the grids (vectors) and measuring recall (queries).
SAMPLE_VECTORS, SAMPLE_QUERIES = 2048, 256

VALUES_PER_TASK = 1 << 21
VECTORS_PER_PROJECTION = 2048
QUERIES_PER_MATMUL = 64

POINT_KEY = ["is_query", "vec_id"]
CANDIDATE_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


class SearchResult(NamedTuple):
    """The `[query_id, rank, vec_id, score]` rows, the window size, and recall on the query sample."""

    neighbours: DataFrame
    window: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    n_curves: int = 16,
    seed: int = 1,
    values_per_task: int = VALUES_PER_TASK,
) -> SearchResult:
    """Return up to `k` approximate nearest neighbours for each `[vec_id, embedding]` query.

    A query never matches its own id. Ranks start at 1, ties go to the smaller id, and the score is
    the inner product summed sequentially in double precision. In both inputs, a row is skipped if
    its id is null or its vector is null, zero, or contains a null or non-finite value. Rows are
    deduplicated by id, keeping the greatest vector, and short vectors are zero-padded. If either
    input is empty, so is the result. Extra columns are ignored. `values_per_task` affects only
    task size.
    """
    # Among identical vectors, only the first k + 1 ids can appear in any result.
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    stored = (
        _select_valid_vectors(vectors, False)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
    )
    points = materialize(
        stored.drop("copy").unionByName(_select_valid_vectors(queries, True))
    )

    is_stored = ~col("is_query")
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    n_stored, n_points, dim, max_norm = points.agg(
        count_if(is_stored),
        count("*"),
        F.max(size("embedding")),
        sqrt(F.max(when(is_stored, squared_norm))),
    ).first()
    if n_stored in (0, n_points):
        return SearchResult(
            _rank_top_k(literal_table(vectors.sparkSession, [], CANDIDATE_SCHEMA), k),
            0,
            1.0,
        )

    sample = _to_matrix(_sample_points(points.filter(is_stored), SAMPLE_VECTORS), dim)
    positions = _compute_curve_positions(
        points, HilbertCurves.draw(sample, max_norm, n_curves, seed), dim, n_stored
    )
    min_windows = _min_windows_for_true_neighbours(points, positions, dim, k)
    window = max(k + 1, int(np.quantile(min_windows, recall, method="higher")))

    def rerank(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        is_query = block["is_query"]
        return _best(
            block.filter(is_query), block.filter(pc.invert(is_query)), dim, k, window
        )

    blocks = _assign_blocks(positions, n_stored, window, max(values_per_task // dim, 1))
    shards = blocks.join(points, POINT_KEY).groupBy("curve", "block", "shard")
    neighbours = _rank_top_k(shards.applyInArrow(rerank, CANDIDATE_SCHEMA), k)
    return SearchResult(neighbours, window, float(np.mean(min_windows <= window)))


def _select_valid_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = vectors.filter(is_finite & exists("embedding", lambda x: x != 0))
    grouped = (
        valid.select(col("vec_id").cast("bigint"), "embedding")
        .dropna()
        .groupBy("vec_id")
    )
    return grouped.agg(F.max("embedding").alias("embedding")).withColumn(
        "is_query", lit(is_query)
    )


def _sample_points(points: DataFrame, n: int) -> pa.Table:
    return points.orderBy(xxhash64("vec_id")).limit(n).toArrow()


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _compute_curve_positions(
    points: DataFrame, curves: HilbertCurves, dim: int, n_stored: int
) -> DataFrame:
    """Return `[curve, is_query, vec_id, place]`, where `place` counts the preceding stored vectors."""

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, VECTORS_PER_PROJECTION):
            keys = curves.keys(
                _to_matrix(batch, dim), batch["is_query"].to_numpy(False)
            )
            for curve, curve_keys in enumerate(np.split(keys, len(curves.shifts))):
                key = pa.array(map(bytes, curve_keys), pa.binary())
                columns = [
                    np.full(len(batch), curve),
                    key,
                    batch["is_query"],
                    batch["vec_id"],
                ]
                yield pa.record_batch(columns, ["curve", "key", "is_query", "vec_id"])

    def add_local_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_seen = 0
        for batch in batches:
            is_stored = ~batch["is_query"].to_numpy(False)
            yield batch.append_column(
                "place", pa.array(n_seen + np.cumsum(is_stored) - is_stored)
            )
            n_seen += is_stored.sum()

    sort_columns = ["curve", "key", *POINT_KEY]
    point_schema = "curve LONG, is_query BOOLEAN, vec_id LONG"
    keys = points.mapInArrow(
        compute_curve_keys, "curve LONG, key BINARY, is_query BOOLEAN, vec_id LONG"
    )
    ordered = keys.repartitionByRange(*sort_columns).sortWithinPartitions(sort_columns)
    ordered = ordered.select("curve", *POINT_KEY, spark_partition_id().alias("part"))
    numbered = materialize(
        ordered.mapInArrow(add_local_positions, f"{point_schema}, part INT, place LONG")
    )

    partition_counts = numbered.groupBy("part").agg(count_if(~col("is_query")))
    partition_ids, sizes = zip(*sorted(partition_counts.collect()))
    offsets = zip(partition_ids, itertools.accumulate(sizes, initial=0))
    offsets = literal_table(points.sparkSession, offsets, "part INT, before LONG")
    position = col("before") + col("place") - col("curve") * n_stored
    return numbered.join(broadcast(offsets), "part").select(
        "curve", *POINT_KEY, position.alias("place")
    )


def _min_windows_for_true_neighbours(
    points: DataFrame, positions: DataFrame, dim: int, k: int
) -> np.ndarray:
    """Return the smallest window size that retrieves each true neighbour of the sampled queries."""
    sample = _sample_points(points.filter("is_query"), SAMPLE_QUERIES)

    def brute_force_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _best(sample, batch, dim, k, None).to_batches()

    ground_truth = materialize(
        _rank_top_k(
            points.filter("NOT is_query").mapInArrow(
                brute_force_top_k, CANDIDATE_SCHEMA
            ),
            k,
        )
    )
    query_positions = positions.filter("is_query").select("curve", "vec_id", "place")
    query_positions = query_positions.toDF("curve", "query_id", "home").join(
        broadcast(ground_truth), "query_id"
    )
    pairs = positions.filter("NOT is_query").join(
        broadcast(query_positions), ["curve", "vec_id"]
    )
    required_window = greatest(
        col("home") - col("place"), col("place") - col("home") + 1
    )
    min_windows = (
        pairs.groupBy("query_id", "vec_id").agg(F.min(required_window)).collect()
    )
    return np.array([row[-1] for row in min_windows] or [0])


def _assign_blocks(
    positions: DataFrame, n_stored: int, window: int, rows_per_task: int
) -> DataFrame:
    """Add `block` and `shard` columns, assigning each query to every block its window overlaps.

    A block with too many queries is replicated into shards, each handling a subset of the queries.
    """
    block_size = min(2 * window, rows_per_task)
    is_query = col("is_query")
    first = when(is_query, greatest(col("place") - window, lit(0)))
    last = when(is_query, least(col("place") + window, lit(n_stored)) - 1)
    first, last = (
        floor(bound.otherwise(col("place")) / block_size) for bound in (first, last)
    )
    blocks = positions.withColumn("block", explode(sequence(first, last)))

    query_counts = (
        blocks.filter(is_query).groupBy("curve", "block").agg(count("*").alias("n"))
    )
    queried_blocks = lookup_join(
        blocks, materialize(query_counts), ["curve", "block"], counts="n"
    ).dropna()
    n_shards = ceil(col("n") / rows_per_task)
    query_shard = array(pmod(xxhash64("vec_id"), n_shards))
    shards = when(is_query, query_shard).otherwise(sequence(lit(0), n_shards - 1))
    return queried_blocks.withColumn("shard", explode(shards)).drop("n")


def _best(
    queries: pa.Table,
    stored: pa.Table | pa.RecordBatch,
    dim: int,
    k: int,
    window: int | None,
) -> pa.Table:
    """Return each query's top `k` vectors in `stored`, within `window` positions of it if given."""
    query_vectors = _to_matrix(queries, dim)
    vectors = _to_matrix(stored, dim)
    query_ids = queries["vec_id"].to_numpy()
    ids = stored["vec_id"].to_numpy()
    starts = np.zeros(len(query_vectors), int)
    ends = np.full(len(query_vectors), len(ids))
    if window:
        positions = stored["place"].to_numpy()
        query_positions = queries["place"].to_numpy()
        starts, ends = np.searchsorted(
            positions, [query_positions - window, query_positions + window]
        )
    # Matmul sums in arbitrary order, so use it only to shortlist, with a tolerance for rounding.
    tolerance = (
        1e-12
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(vectors, axis=1).max(initial=0)
    )

    results = [(query_ids[:0], ids[:0], np.zeros(0))]
    for offset in range(0, len(query_vectors), QUERIES_PER_MATMUL):
        chunk = slice(offset, offset + QUERIES_PER_MATMUL)
        candidates = np.arange(starts[chunk].min(), ends[chunk].max())
        is_eligible = (candidates >= starts[chunk, None]) & (
            candidates < ends[chunk, None]
        )
        is_eligible &= ids[candidates] != query_ids[chunk, None]
        approx_scores = np.where(
            is_eligible,
            query_vectors[chunk] @ vectors[candidates[0] : candidates[-1] + 1].T,
            -np.inf,
        )
        kth = max(len(candidates) - k, 0)
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance[chunk]
        query_idx, vector_idx = np.nonzero(
            is_eligible & ~(approx_scores < cutoff[:, None])
        )
        query_idx = query_idx + offset
        vector_idx = candidates[vector_idx]

        scores = np.zeros(len(query_idx))
        for axis in range(dim):
            scores += query_vectors[query_idx, axis] * vectors[vector_idx, axis]
        top_k = np.lexsort((ids[vector_idx], -scores, query_idx))[
            ranges(0, np.bincount(query_idx - offset)) < k
        ]
        results.append(
            (query_ids[query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_matrix(points: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    sizes = pc.list_value_length(points["embedding"]).to_numpy()
    matrix = np.zeros((len(sizes), dim))
    matrix[np.arange(dim) < sizes[:, None]] = pc.list_flatten(
        points["embedding"]
    ).to_numpy()
    return matrix
