"""Test that multi-fold experiments shuffle the ratings once and write no per-user data."""

from halfstar.operators import experiments
from halfstar.operators.effects import fit_effects
from halfstar.operators.sampling import HashOrder
from halfstar.operators.splitting import split_with_coverage
from tests.support import assert_same_rows
from tests.test_scoring import total_shuffle_and_output_bytes, rating_log


def test_cross_validation_stays_within_io_budget(spark, task_metrics):
    ratings = rating_log(spark)
    with task_metrics() as tasks:
        assert experiments.cross_validate(ratings).count() == 41
    assert total_shuffle_and_output_bytes(tasks) < 100 * ratings.count()


def test_backtest_stays_within_write_budget(spark, task_metrics):
    ratings = rating_log(spark)
    with task_metrics() as tasks:
        assert experiments.backtest_by_year(ratings).count() == 12
    assert sum(task.bytes_written for task in tasks) < 20 * ratings.count()


def test_score_by_seed_shares_shuffles_across_seeds(spark, setting, task_metrics):
    user_id_expr = "if(ts % 50 = 0, ts, user_id) AS user_id"
    ratings = rating_log(spark).selectExpr(
        user_id_expr, "movie_id", "rating", "ts", "movie_year"
    )
    split = split_with_coverage(ratings, HashOrder(4))
    score = fit_effects(split.kept).evaluate(split.held_out).first()
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with task_metrics() as tasks:
        scores = experiments.score_by_seed(ratings, range(1, 6))
    assert total_shuffle_and_output_bytes(tasks) < 80 * ratings.count()
    assert_same_rows(
        scores.filter("seed = 4"), [(4, score.n, split.returned.count(), score.rmse)]
    )
