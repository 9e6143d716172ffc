"""Test connected components against a union-find reference implementation."""

import collections
from pathlib import Path

from halfstar.operators.components import find_connected_components
from halfstar.plans.exploration import rating_graph_components
from halfstar.plans.inputs import usable_ratings
from halfstar.runtime import map_concurrently
from tests.support import assert_same_rows, write_tables


def union_find_components(ratings):
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for user, movie, *_ in ratings:
        parents[find_root(("user", user))] = find_root(("movie", movie))
    edges_by_root = collections.defaultdict(list)
    for user, movie, *_ in ratings:
        edges_by_root[find_root(("movie", movie))].append((user, movie))
    components = [tuple(zip(*edges)) for edges in edges_by_root.values()]
    return [
        (min(movies), len(set(users)), len(set(movies)), len(users))
        for users, movies in components
    ]


def test_matches_union_find_on_sample_edge_case_empty_and_chain_graphs(
    spark, sample_dir, odd_dir, empty_dir, tmp_path
):
    chain = [
        (user, user + step, 3.0, 1)
        for user in range(600)
        for step in (0, 1)
        if user != 350
    ]
    overlapping_ids = [(5000, 5001, 3.0, 1), (5001, 5000, 3.0, 1)]
    chain_dir = write_tables(tmp_path, ratings=chain + overlapping_ids)

    def check(data_dir):
        expected = union_find_components(usable_ratings(spark, data_dir).collect())
        assert_same_rows(rating_graph_components(spark, data_dir), expected)

    map_concurrently(spark, check, [chain_dir, sample_dir, odd_dir, empty_dir])


def test_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_stages = set(checkpoint_dir.rglob("stage-*"))
    chain = spark.range(12).selectExpr(
        "id DIV 2 AS user_id", "(id + 1) DIV 2 AS movie_id"
    )
    components = find_connected_components(chain)

    assert len(set(checkpoint_dir.rglob("stage-*")) - existing_stages) == 1
    assert_same_rows(components, [(0, 6, 7, 12)])
