"""Test aggregations against hand-computed values for six valid ratings with a mean of 3."""

import calendar
import math
from datetime import date

import pytest

from halfstar.plans import experiments, exploration
from tests.support import assert_same_rows, write_tables

JANUARY = date(2020, 1, 1)
DECEMBER = date(2020, 12, 1)
NEXT_JANUARY = date(2021, 1, 1)

# Movie 20 has a duplicate genre and is rated before its release; movie 30 is not in the catalogue.
MOVIES = [(10, "Up (1999)", "A|B"), (20, "Down (2021)", " A |A|")]
RATINGS = [
    (1, 10, 4.0, JANUARY),
    (1, 10, 4.0, JANUARY),
    (2, 10, 4.0, DECEMBER),
    (1, 20, 5.0, DECEMBER),
    (2, 30, 0.5, NEXT_JANUARY),
    (3, 30, 0.5, NEXT_JANUARY),
    (None, 10, 1.0, JANUARY),
    (4, 10, math.nan, JANUARY),
]

CASES = {
    "genre_breakdown": [
        ("A", 4, 2, 2, 4.25, 0.5),
        ("B", 3, 1, 2, 4.0, 0.0),
        (None, 2, 1, 2, 0.5, 0.0),
    ],
    "top_movies_per_genre": [
        ("A", 1, 10, "Up (1999)", 3, 3 + 3 / 8, 2),
        ("A", 2, 20, "Down (2021)", 1, 3 + 2 / 6, 1),
        ("B", 1, 10, "Up (1999)", 3, 3 + 3 / 8, 1),
    ],
    "activity_distribution": [
        ("user", 1, 1, 1, 1 / 6, 0.5),
        ("user", 2, 2, 5, 5 / 6, 3.5),
        ("movie", 1, 1, 1, 1 / 6, 5.0),
        ("movie", 2, 2, 5, 5 / 6, 2.6),
    ],
    "monthly_rating_trend": [
        (JANUARY, 2, 1, 1, 4.0, 4.0),
        (DECEMBER, 2, 2, 1, 4.5, 4.25),
        (NEXT_JANUARY, 2, 2, 1, 0.5, 2.5),
    ],
    "rating_by_movie_age": [(21, 3, 1, 4.0), (-1, 1, 1, 5.0), (None, 2, 1, 0.5)],
    "approx_heavy_keys": [
        *[("movie", 10, 3), ("movie", 20, 1), ("movie", 30, 2)],
        *[("user", 1, 3), ("user", 2, 2), ("user", 3, 1)],
    ],
}


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    ratings = [(*row, calendar.timegm(day.timetuple())) for *row, day in RATINGS]
    return write_tables(tmp_path_factory.mktemp("log"), ratings=ratings, movies=MOVIES)


@pytest.mark.parametrize("name", CASES)
def test_aggregations_match_hand_computed_results(spark, log_dir, name):
    assert_same_rows(getattr(exploration, name)(spark, log_dir), CASES[name])


def test_yearly_backtest_predicts_from_previous_year(spark, log_dir):
    """Train on 2020 (mean 4.25) and score 2021, where the movie and one of two users are unseen."""
    user_effect = (-0.25 + 0.75 / 8) / 6
    rmse = math.hypot(3.75 + user_effect, 3.75) / math.sqrt(2)
    assert_same_rows(
        experiments.yearly_backtest(spark, log_dir), [(2021, 4, 2, 2, rmse, None)]
    )
