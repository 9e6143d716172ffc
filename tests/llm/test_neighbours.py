"""Tests for Hilbert curves and for nearest-neighbour search against brute force."""

import itertools
import math

import numpy as np
import pytest

from halfstar.llm.curves import hilbert_keys
from halfstar.llm.neighbours import find_nearest_neighbours
from halfstar.runtime import literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def check_and_compute_recall(neighbours, matrix, stride, k=20):
    """Check the scores and ordering of `neighbours` and return recall@k against exact search."""
    matrix, hits, queries = matrix.astype(float), 0, range(0, len(matrix), stride)
    by_query = itertools.groupby(sorted(neighbours.collect()), lambda row: row.query_id)
    for query, (query_id, rows) in zip(queries, by_query, strict=True):
        _, ranks, ids, scores = zip(*rows)
        exact_scores = np.cumsum(matrix * matrix[query], axis=1)[:, -1]
        exact_order = [
            i for i in np.argsort(-exact_scores, kind="stable") if i != query
        ]
        assert query_id == query and ranks == tuple(range(1, k + 1))
        assert list(ids) == [i for i in exact_order if i in ids] and scores == tuple(
            exact_scores[list(ids)]
        )
        hits += len(set(ids) & set(exact_order[:k]))
    return hits / (k * len(queries))


def search(spark, matrix, stride, **options):
    vectors = literal_table(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    return find_nearest_neighbours(
        vectors, vectors.filter(f"vec_id % {stride} = 0"), **options
    )


@pytest.mark.parametrize("n_axes, side", [(2, 256), (3, 16), (5, 4)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(n_axes, side):
    cells = np.array(list(itertools.product(range(side), repeat=n_axes)), np.uint8)
    keys = [int.from_bytes(bytes(key)) for key in hilbert_keys(cells)]
    assert sorted(keys) == list(range(len(cells)))
    assert set(
        np.abs(np.diff(cells[np.argsort(keys)].astype(int), axis=0)).sum(axis=1)
    ) == {1}


def test_clustered_vectors_reach_high_recall_with_small_window(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 32))[rng.integers(60, size=3000)]
    matrix += rng.normal(0, 0.2, (3000, 32))
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    result = search(spark, matrix, 5)
    assert result.window < 60 and result.recall >= 0.95
    assert check_and_compute_recall(result.neighbours, matrix, 5) >= 0.9


def test_handles_varying_norms_and_skew_across_task_sizes(spark, no_broadcast, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(2)
    matrix = (rng.normal(size=(900, 8)) * rng.uniform(0.2, 3, (900, 1))).astype(
        np.float32
    )
    matrix[::3] = 4
    neighbours = search(spark, matrix, 2, n_curves=5).neighbours
    assert check_and_compute_recall(neighbours, matrix, 2) >= 0.9
    assert_same_rows(
        search(spark, matrix, 2, n_curves=5, values_per_task=400).neighbours, neighbours
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 1.0]),
        (1, [2.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 2.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows += [*enumerate(invalid_embeddings, start=10), (None, [9.0, 9.0])]
    vectors = with_conflicting_columns(literal_table(spark, rows, VECTORS_SCHEMA))
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    ).neighbours
    assert_same_rows(neighbours, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])

    single_df = vectors.filter("vec_id = 0")
    for corpus, queries in (
        (single_df, single_df),
        (single_df, single_df.limit(0)),
        (single_df.limit(0), single_df),
    ):
        assert find_nearest_neighbours(corpus, queries).neighbours.isEmpty()
