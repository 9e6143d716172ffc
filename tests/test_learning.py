"""Test the ranking of recommendations based on users' genre interests."""

import numpy as np
import pandas as pd
import pytest

from halfstar.learning.interests import recommend_by_interest
from halfstar.plans.inputs import catalogue, usable_ratings
from halfstar.plans.inputs_sql import SPLITS
from halfstar.runtime import map_concurrently
from tests.support import assert_same_rows, run_sql, write_tables


def query_to_pandas(data_dir, query):
    return run_sql(data_dir, query).to_pandas()


def error_ratio(pdf, label_col):
    rmse = (
        pdf[["prediction", "baseline"]].sub(pdf[label_col], axis=0).pow(2).mean() ** 0.5
    )
    return rmse["prediction"] / rmse["baseline"]


def test_top_k_is_prefix_of_full_ranking(spark, odd_dir):
    ratings = usable_ratings(spark, odd_dir)
    movies = catalogue(spark, odd_dir)
    top_k, full_ranking = map_concurrently(
        spark, lambda k: recommend_by_interest(ratings, movies, k), [3, movies.count()]
    )
    assert_same_rows(top_k, full_ranking.where("rank <= 3"))


def test_third_preferred_genre_affects_ranking(spark, tmp_path):
    movies = [(i, "t", genre) for i, genre in enumerate("AAABBCDC")]
    ratings = [(1, movie, 5.0, 1) for movie in range(6)] + [
        (2, 6, 5.0, 1),
        (2, 7, 5.0, 1),
    ]
    data_dir = write_tables(tmp_path, movies=movies, ratings=ratings)
    recommendations = recommend_by_interest(
        usable_ratings(spark, data_dir), catalogue(spark, data_dir)
    )
    assert_same_rows(
        recommendations.where("user_id = 1").select("rank", "movie_id"),
        [(1, 7), (2, 6)],
    )
