"""Test that iterative fitting stays within its shuffle and output budget."""

import itertools

from halfstar.operators.backfitting import backfit, fit_jointly, compute_learning_curve
from tests.test_scoring import total_shuffle_and_output_bytes, rating_log


def test_learning_curve_stays_within_io_budget(spark, no_broadcast, task_metrics):
    ratings = rating_log(spark)
    with task_metrics() as tasks:
        compute_learning_curve(
            list(itertools.islice(backfit(ratings), 3)),
            ratings,
            ratings.filter("ts % 10 = 0"),
        )
    assert total_shuffle_and_output_bytes(tasks) < 30 * ratings.count()


def test_joint_fit_shuffles_ratings_once(spark, no_broadcast, task_metrics):
    ratings = rating_log(spark)
    with task_metrics() as tasks:
        assert fit_jointly(ratings, tolerance=1e-4).effects["user_id"].count() == 5000
    assert total_shuffle_and_output_bytes(tasks) < 20 * ratings.count()
