"""Test per-genre statistics against a pure Python reference implementation."""

import statistics

from halfstar.operators.breakdowns import compute_genre_statistics
from halfstar.runtime import literal_table
from tests.support import assert_same_rows
from tests.test_scoring import rating_log


def test_aggregates_many_genres_without_shuffling_every_user_genre_pair(
    spark, task_metrics
):
    genres = {i: {f"g{i * n % 100}" for n in range(1, 1 + i % 7)} for i in range(190)}
    movies = [(movie, "t", "|".join(names)) for movie, names in genres.items()]
    movies = literal_table(
        spark, movies, "movie_id BIGINT, title STRING, genres STRING"
    )
    ratings, rows_by_genre = rating_log(spark), {}
    for user, movie, rating, *_ in ratings.collect():
        for genre in genres.get(movie) or [None]:
            rows_by_genre.setdefault(genre, []).append((movie, user, rating))
    expected = []
    for genre, rows in rows_by_genre.items():
        *id_columns, rating_values = zip(*rows)
        mean_and_stddev = statistics.fmean(rating_values), statistics.stdev(
            rating_values
        )
        expected.append(
            (genre, len(rows), *(len(set(ids)) for ids in id_columns), *mean_and_stddev)
        )

    with task_metrics() as tasks:
        assert_same_rows(compute_genre_statistics(ratings, movies), expected)
    n_user_genre_pairs = sum(row[3] for row in expected)
    assert (
        len(expected) > 64
        and sum(task.rows_shuffled for task in tasks) < n_user_genre_pairs / 4
    )
