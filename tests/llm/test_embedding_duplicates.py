"""Test multi-index duplicate search against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from halfstar.llm import embedding_duplicates
from halfstar.llm.embedding_duplicates import (
    VectorDedupSettings,
    find_duplicate_vectors,
)
from halfstar.llm.multi_index import MultiIndex
from halfstar.llm.vector_sketches import STRIDE, Sketcher
from halfstar.runtime import literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, topic STRING"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_with_duplicates(n_random, width=32):
    """Generate rows of random vectors with near and exact duplicates.

    Includes neighbours on both sides of the similarity threshold, a dense cluster and a chain.
    """
    rng = np.random.default_rng(1)
    random_vectors = normalize_rows(rng.normal(size=(n_random, width)))

    def perturb(centres, low, high):
        offsets = normalize_rows(rng.normal(size=centres.shape))
        return centres + offsets * rng.uniform(low, high, (len(centres), 1))

    neighbours = 3 * perturb(random_vectors[: n_random // 2], 0.1, 0.25)
    cluster = perturb(np.tile(random_vectors[0], (150, 1)), 0.02, 0.2)
    angles = np.arange(15)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(width)[0] + np.sin(angles) * np.eye(width)[-1]
    matrix = np.concatenate(
        [random_vectors, neighbours, cluster, chain, cluster[:20], neighbours[:20]]
    )
    topics = rng.choice(["x", "y"], len(matrix), p=[0.9, 0.1])
    return list(
        zip(rng.permutation(len(matrix)).tolist(), matrix.tolist(), topics.tolist())
    )


def brute_force_duplicates(rows):
    ids, matrix, topics = map(np.array, zip(*rows))
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.98) & (
        topics[:, None] == topics
    )
    component_ids = ids
    while (
        (min_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = min_ids
    columns = ids, adjacency.sum(axis=1) - 1, component_ids, component_ids == ids
    return list(zip(*(column.tolist() for column in columns)))


@pytest.mark.parametrize("reach", [0.0, 0.2, math.inf])
def test_traversal_returns_cells_within_reach_sorted_by_distance(reach):
    vectors = normalize_rows(np.random.default_rng(1).normal(size=(300, 9)))
    index = MultiIndex.fit(vectors, n_words=7, spacing=0.1, seed=1)
    centroids = np.array(
        [np.append(first, second) for first in index.first for second in index.second]
    )
    vector_indices, cells = map(np.concatenate, zip(*index.traverse(vectors, reach)))
    assert len(centroids) == 49
    for i, vector in enumerate(vectors):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        expected = distances.argsort()[: (distances <= min(distances) + reach).sum()]
        assert cells[vector_indices == i].tolist() == expected.tolist()


def test_near_duplicate_cluster_maps_to_one_codeword():
    rng = np.random.default_rng(1)
    cluster = normalize_rows(1 + 0.01 * rng.normal(size=(900, 16)))
    index = MultiIndex.fit(
        np.concatenate([cluster, normalize_rows(rng.normal(size=(100, 16)))]),
        8,
        0.14,
        1,
    )
    assert len(set(next(index.traverse(cluster, 0))[1])) == 1


@pytest.mark.parametrize("width", [2, 5, 64, 768])
@pytest.mark.parametrize("cosine", [0.5, 0.98, 0.99999])
def test_sketch_filter_has_no_false_negatives_at_threshold(width, cosine):
    rng = np.random.default_rng(1)
    sketcher = Sketcher(width)
    # Heavy tails get clipped. The worst case is a vector that is non-zero only in the
    # sketched dimensions.
    left, orthogonal = rng.standard_cauchy((2, 600, width))
    if sketcher.n_bytes > 1:
        left[::2] *= np.arange(width) % STRIDE == 0
        orthogonal[::2] *= np.arange(width) % STRIDE == 0
    left = normalize_rows(left)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * left).sum(axis=1, keepdims=True) * left
    )
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    sketches = [sketcher.unpack(sketcher.pack(side)) for side in (left, right)]
    assert sketcher.may_reach(*sketches, cosine).diagonal().all()


def test_only_vectors_with_a_candidate_match_are_shuffled(
    spark, no_broadcast, task_metrics, tmp_path, monkeypatch
):
    # Keep the codebook training sample to a small fraction of the rows, as in a large table.
    monkeypatch.setattr(embedding_duplicates, "SAMPLE_VECTORS", 200)
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(4000, 128))
    matrix = np.concatenate(
        [random_vectors, random_vectors[:40] + 0.05 * rng.normal(size=(40, 128))]
    )
    rows = [(i, vector, "x") for i, vector in enumerate(matrix.tolist())]
    literal_table(spark, rows, VECTORS_SCHEMA).write.parquet(str(tmp_path / "vectors"))
    with task_metrics() as tasks:
        result_df = find_duplicate_vectors(
            spark.read.parquet(str(tmp_path / "vectors"))
        ).vectors
        assert_same_rows(result_df, brute_force_duplicates(rows))
    assert sum(task.bytes_shuffled for task in tasks) < 0.6 * matrix.nbytes


@pytest.mark.parametrize("slice_nodes, threshold", [(1024, "24m"), (16, "-1")])
def test_full_recall_matches_brute_force_regardless_of_partitioning(
    spark, setting, slice_nodes, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = make_vectors_with_duplicates(300)
    settings = VectorDedupSettings(recall=1, slice_nodes=slice_nodes)
    result = find_duplicate_vectors(
        literal_table(spark, rows, VECTORS_SCHEMA), "topic", settings
    )
    assert_same_rows(result.vectors, brute_force_duplicates(rows))


def test_reaches_target_recall_probing_small_fraction_of_cells(spark, monkeypatch):
    rows = make_vectors_with_duplicates(2500)
    original_link = embedding_duplicates._link
    probed_fractions = []

    def spy_link(nodes_df, probes_df, *args):
        probed_fractions.append(
            probes_df.count()
            / nodes_df.count()
            / probes_df.select("cell").distinct().count()
        )
        return original_link(nodes_df, probes_df, *args)

    monkeypatch.setattr(embedding_duplicates, "_link", spy_link)
    result = find_duplicate_vectors(literal_table(spark, rows, VECTORS_SCHEMA), "topic")
    outputs = result.vectors.collect(), brute_force_duplicates(rows)
    actual, expected = (
        np.array([n_links for _, n_links, *_ in sorted(output)]) for output in outputs
    )
    assert (
        (actual <= expected).all()
        and actual[expected == 1].mean() >= 0.99
        and (expected == 1).sum() > 1000
    )
    assert result.recall >= 0.999 and actual.sum() >= 0.99 * expected.sum()
    assert probed_fractions[0] < 0.05


def test_large_dense_cluster_has_linear_cost(spark, monkeypatch):
    original_tiles = embedding_duplicates._tiles
    row_counts = []

    def spy_tiles(*args):
        row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(embedding_duplicates, "_tiles", spy_tiles)
    matrix = 1 + 0.01 * np.random.default_rng(1).normal(size=(3000, 8))
    rows = [(i, matrix[i % 3000].tolist(), "x") for i in range(6000)]
    df = literal_table(spark, rows, VECTORS_SCHEMA)
    result_df = find_duplicate_vectors(
        df, settings=VectorDedupSettings(slice_nodes=50)
    ).vectors
    assert_same_rows(
        result_df.select("n_links", "component_id").distinct(), [(5999, 0)]
    )
    assert sum(row_counts) <= 3000


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(10 + i, vector, "x") for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], "y")]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    duplicates = [(3, [1.0, 0.0])] * 2 + [
        (4, [1e300, 1e298]),
        (5, [1e-300]),
        (None, [2.0, 0.0, 0.1]),
    ]
    rows += [(*row, "x") for row in [*duplicates, (None, [-1.0, 0.0])]]
    expected += [(vec_id, 4, 3, vec_id == 3) for vec_id, _ in duplicates] + [
        (None, 0, None, True)
    ]

    df = with_conflicting_columns(literal_table(spark, rows, VECTORS_SCHEMA))
    assert_same_rows(find_duplicate_vectors(df, "topic").vectors, expected)
    assert find_duplicate_vectors(df.limit(0), "topic").vectors.isEmpty()


def test_handles_one_dimensional_vectors(spark):
    df = literal_table(
        spark, [(1, [2.0], "x"), (2, [5.0], "y"), (3, [-1.0], "x")], VECTORS_SCHEMA
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert_same_rows(find_duplicate_vectors(df).vectors, expected)
