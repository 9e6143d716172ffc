"""Test that joins over user blocks match plain joins and that cached blocks are released."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, nullif, spark_partition_id
from halfstar.operators.blocks import UserBlocks, lookup_by_user
from halfstar.operators.joins import LookupSpec, lookup_join_all
from halfstar.runtime import literal_table, materialize
from halfstar.sources.tables import SCHEMAS
from tests.support import assert_same_rows


def make_skewed_ratings(spark, hot_user_id=None):
    """Build 600 ratings with duplicate pairs and null years, about half from a single user."""
    rng, rows = random.Random(3), []
    for ts in range(600):
        user = rng.choice([hot_user_id, rng.randrange(60)])
        movie = rng.randrange(40)
        year = str(movie % 5) if movie % 7 else None
        rows.append((user, movie, rng.randrange(10) / 2, ts, year))
    df = literal_table(spark, rows, f"{SCHEMAS['ratings']}, movie_year STRING")
    return materialize(df.repartition(2))


@pytest.mark.parametrize("busy", [None, 2**62 + 1])
def test_block_join_handles_null_unmatched_and_hot_keys(
    spark, small_blocks, setting, busy
):
    ratings = make_skewed_ratings(spark, busy).withColumn(
        "movie_id", nullif("movie_id", lit(1))
    )
    movies = literal_table(
        spark, [(None, "x"), (2, "y"), (99, "z")], "movie_id INT, tag STRING"
    )
    users = literal_table(spark, [(busy, 0.5), (7, 1.5)], "user_id BIGINT, bias DOUBLE")
    lookups = [LookupSpec(movies, "movie_id"), LookupSpec(users, "user_id")]
    expected = lookup_join_all(ratings, lookups).collect()
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    joined = (
        lookup_by_user(ratings, lookups)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert_same_rows([row[:-1] for row in joined], expected)
    assert len({row.task for row in joined if row.user_id == busy}) > 1


def test_cached_blocks_are_unpersisted_on_exit(spark):
    get_persistent_rdds = spark._jsc.getPersistentRDDs
    initial_count = len(get_persistent_rdds())
    with UserBlocks(make_skewed_ratings(spark), width=1).kept():
        assert len(get_persistent_rdds()) > initial_count
    assert len(get_persistent_rdds()) == initial_count
