"""Test the k-core of the rating matrix against a pure Python peeling algorithm."""

import collections

import pytest

from halfstar.operators import cores
from halfstar.plans.inputs_sql import FACTS
from halfstar.plans.maintenance import build_core_rating_matrix
from halfstar.runtime import map_concurrently
from halfstar.sources.store import TableSet
from tests.support import assert_same_rows, to_sorted_rows, run_sql, write_tables


def brute_force_k_core(data_dir, k):
    ratings = run_sql(
        data_dir, f"WITH {FACTS} SELECT ts, rating, user_id, movie_id FROM facts"
    )
    pairs = {
        (user, movie): (rating, ts)
        for ts, rating, user, movie in sorted(to_sorted_rows(ratings))
    }
    while True:
        users, movies = (
            collections.Counter(pair[axis] for pair in pairs) for axis in (0, 1)
        )
        core = {
            (u, m): values
            for (u, m), values in pairs.items()
            if min(users[u], movies[m]) >= k
        }
        if core == pairs:
            users, movies = sorted(users), sorted(movies)
            return [
                (u, m, *values, users.index(u), movies.index(m))
                for (u, m), values in core.items()
            ]
        pairs = core


def make_cycle_with_tail(length):
    """Build a 4-cycle of two users and two movies with an alternating user-movie path attached."""
    pairs = [(user, movie) for user in (0, -1) for movie in (0, -1)]
    pairs += [(i, movie) for i in range(1, length) for movie in (i - 1, i)]
    return [(user, movie, 3.0, 1) for user, movie in pairs]


def test_matches_brute_force_on_sample_edge_case_and_empty_tables(
    spark, sample_dir, odd_dir, empty_dir
):
    def check(data_dir):
        assert_same_rows(
            build_core_rating_matrix(spark, data_dir), brute_force_k_core(data_dir, 5)
        )

    assert brute_force_k_core(sample_dir, 5)
    map_concurrently(spark, check, [sample_dir, odd_dir, empty_dir])


@pytest.mark.parametrize(
    "length, group_size, most_passes", [(2000, 1 << 17, 2), (4, 2, 7)]
)
def test_prunes_entire_chain_in_bounded_passes(
    spark, tmp_path, monkeypatch, length, group_size, most_passes
):
    peel_calls, original_peel = [], cores._peel
    monkeypatch.setattr(cores, "PAIRS_PER_GROUP", group_size)
    monkeypatch.setattr(
        cores, "_peel", lambda *args: peel_calls.append(1) or original_peel(*args)
    )
    data_dir = write_tables(tmp_path / "in", ratings=make_cycle_with_tail(length) * 2)

    entries = build_core_rating_matrix(spark, data_dir, tmp_path / "out", k=2)

    assert_same_rows(
        entries, [(*row, row[0] + 1, row[1] + 1) for row in make_cycle_with_tail(0)]
    )
    assert len(peel_calls) <= most_passes
    for name in ("users", "movies"):
        index = TableSet(spark, tmp_path / "out/core_matrix").read(name)
        assert_same_rows(index, [(-1, 0, 2), (0, 1, 2)])


def test_detects_existing_k_core_without_shuffling_edges(
    spark, no_broadcast, task_metrics
):
    pairs = spark.range(10_000).selectExpr(
        "id % 100 AS user_id", "id div 100 AS movie_id"
    )
    with task_metrics() as tasks:
        assert cores.compute_k_core(pairs, 5).count() == 10_000
    assert sum(task.rows_shuffled for task in tasks) < 1000
