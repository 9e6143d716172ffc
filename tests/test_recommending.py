"""Test top-k unrated movie recommendations against a brute-force reference."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from halfstar.operators import recommending
from halfstar.operators.recommending import select_top_unrated, rank_movies
from halfstar.runtime import literal_table
from tests.support import assert_same_rows

N_MOVIES = 330


@pytest.mark.parametrize("k", [10, 70])
def test_selects_top_unrated_movies_for_any_history_size(spark, monkeypatch, k):
    monkeypatch.setattr(recommending, "HEAD_MARGIN", 62)
    all_movies = set(range(N_MOVIES))
    histories = [
        set(),
        set(range(64)),
        set(range(60)),
        set(range(256)),
        all_movies,
        all_movies - {0, 63, 64, 329},
        all_movies - set(range(5, N_MOVIES, 29)),
        set(random.Random(2).sample(range(N_MOVIES), 200)) | {9999},
    ]
    pairs = [
        (user, movie)
        for user, movies in enumerate(histories)
        for movie in [*movies] * 2
    ]
    rated_df = literal_table(spark, pairs, "user_id BIGINT, movie_id BIGINT")
    ranking = rank_movies(
        spark.range(N_MOVIES).toDF("movie_id"), -floor(col("movie_id") / 7)
    )

    recommendations_df = select_top_unrated(
        ranking, spark.range(len(histories)).toDF("user_id"), rated_df, k
    )

    expected = [
        (user, rank, movie)
        for user, movies in enumerate(histories)
        for rank, movie in enumerate(sorted(all_movies - movies)[:k], start=1)
    ]
    assert_same_rows(recommendations_df.select("user_id", "rank", "movie_id"), expected)
