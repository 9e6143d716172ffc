"""The k-core of a rating matrix: the largest submatrix where every user and movie has degree >= k.

Removing a low-degree user can push a movie below the threshold, and vice versa, so the matrix is
peeled until it stops shrinking. Long removal cascades run through users and movies whose degree is
just above the threshold. Each pass therefore resolves cascades among those nodes locally, in tasks
that receive groups of bounded size.
"""

from __future__ import annotations

import collections
import itertools
import sys
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from halfstar.operators.joins import LookupSpec, lookup_join, lookup_join_all
from halfstar.operators.ordering import add_row_numbers
from halfstar.runtime import (
    iterate_with_scratch_cleanup,
    map_concurrently,
    materialize,
    materialize_all,
)
from halfstar.sources.tables import USER_MOVIE_KEY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_GROUP = 1 << 17

# Users and movies with a degree below this multiple of k are candidates for local peeling.
FRAGILE = 4

SIZES = {"user_id": "n_movies", "movie_id": "n_users"}
INDEXES = {"user_id": "user_index", "movie_id": "movie_index"}


class IndexedMatrix(NamedTuple):
    """Pairs with user and movie indexes, plus the id, index and degree of each user and movie."""

    entries: DataFrame
    users: DataFrame
    movies: DataFrame


def compute_k_core(pairs: DataFrame, k: int) -> DataFrame:
    """Return the largest subset of distinct `pairs` where every user and movie has degree >= `k`."""

    def with_candidate_degrees(remaining: DataFrame) -> list[DataFrame]:
        candidates = (
            _compute_degrees(remaining, key).filter(col(SIZES[key]) < FRAGILE * k)
            for key in USER_MOVIE_KEY
        )
        return [remaining, *materialize_all(*candidates)]

    initial_state = with_candidate_degrees(materialize(pairs))
    iterations = iterate_with_scratch_cleanup(
        pairs.sparkSession,
        lambda state: with_candidate_degrees(_peel(k, *state)),
        initial_state,
    )
    for core, *degree_tables in itertools.chain([initial_state], iterations):
        if all(table.isEmpty() for table in _find_low_degree_nodes(degree_tables, k)):
            return core


def build_indexed_matrix(pairs: DataFrame) -> IndexedMatrix:
    """Assign zero-based indexes, by ascending id, to the users and movies of materialized `pairs`."""

    def build_index(key: str) -> DataFrame:
        ranked = add_row_numbers(
            materialize(_compute_degrees(pairs, key)), [], [key], "rank"
        )
        index = (col("rank") - 1).alias(INDEXES[key])
        return materialize(ranked.select(key, index, SIZES[key]))

    index_tables = map_concurrently(pairs.sparkSession, build_index, USER_MOVIE_KEY)
    entries = lookup_join_all(
        pairs, map(LookupSpec, index_tables, USER_MOVIE_KEY, SIZES.values())
    )
    return IndexedMatrix(entries.drop(*SIZES.values()), *index_tables)


def _compute_degrees(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.groupBy(key).agg(count("*").alias(SIZES[key]))


def _find_low_degree_nodes(
    degree_tables: Sequence[DataFrame], k: int
) -> list[DataFrame]:
    return [
        table.filter(col(degree_col) < k)
        for table, degree_col in zip(degree_tables, SIZES.values())
    ]


def _peel(k: int, pairs: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Remove the pairs of users and movies with degree below `k`, plus cascades found locally.

    `users` and `movies` hold the degrees of the candidates (see `FRAGILE`). Few pairs have a
    candidate movie, and after the first pass few ids are below `k`, so later passes drop their
    pairs without a shuffle.
    """
    candidate_pairs = materialize(
        lookup_join(pairs.select(*USER_MOVIE_KEY), movies, "movie_id").dropna(
            subset="n_users"
        )
    )
    candidate_pairs = materialize(
        lookup_join(candidate_pairs, users, "user_id").dropna(subset="n_movies")
    )
    group_id = pmod(
        xxhash64("movie_id"), lit(candidate_pairs.count() // PAIRS_PER_GROUP + 1)
    )
    groups = candidate_pairs.withColumn("group", group_id).groupBy("group")
    pairs_to_drop = groups.applyInArrow(
        lambda group: _peel_group(group, k), pairs.select(*USER_MOVIE_KEY).schema
    )
    low_degree_nodes = materialize_all(*_find_low_degree_nodes([users, movies], k))
    remaining = lookup_join_all(
        pairs, map(LookupSpec, low_degree_nodes, USER_MOVIE_KEY)
    ).filter(coalesce(*SIZES.values()).isNull())
    remaining = remaining.join(materialize(pairs_to_drop), [*USER_MOVIE_KEY], "anti")
    return materialize(remaining.select(pairs.columns))


def _peel_group(group: pa.Table, k: int) -> pa.Table:
    """Return the pairs in a group that must be dropped even if all pairs outside it are kept."""
    degrees = {}
    adjacency = collections.defaultdict(list)
    for row_index, row in enumerate(group.to_pylist()):
        user, movie = ((key, row[key]) for key in USER_MOVIE_KEY)
        degrees[user], degrees[movie] = (
            row[degree_col] for degree_col in SIZES.values()
        )
        adjacency[user].append((row_index, movie))
        adjacency[movie].append((row_index, user))

    nodes_to_drop = [node for node, degree in degrees.items() if degree < k]
    is_dropped = [False] * len(group)
    while nodes_to_drop:
        for row_index, neighbour in adjacency[nodes_to_drop.pop()]:
            if not is_dropped[row_index]:
                is_dropped[row_index] = True
                degrees[neighbour] -= 1
                if degrees[neighbour] == k - 1:
                    nodes_to_drop.append(neighbour)
    return group.select(USER_MOVIE_KEY).filter(is_dropped)
