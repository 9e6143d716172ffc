"""Test the shuffle cost of fitting and evaluation when effect tables cannot be broadcast."""

from halfstar.operators.effects import EFFECT_KEYS, fit_effects, compute_group_effects
from halfstar.operators.variants import Variant, fit_variants
from tests.support import assert_same_rows
from tests.test_scoring import total_shuffle_and_output_bytes, rating_log


def test_year_effects_shuffle_ratings_once(spark, no_broadcast, task_metrics):
    ratings = rating_log(spark)
    model = fit_effects(ratings, EFFECT_KEYS[:2])
    with task_metrics() as tasks:
        year_effects = model.extended(ratings, "movie_year").effects["movie_year"]
    assert sum(task.rows_shuffled for task in tasks) < 1.5 * ratings.count()
    assert_same_rows(
        year_effects,
        compute_group_effects(model.residuals(ratings), ["movie_year"], model.lam),
    )


def test_fit_stays_within_io_budget(spark, setting, task_metrics):
    ratings = rating_log(spark)
    expected = fit_effects(ratings)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with task_metrics() as tasks:
        model = fit_effects(ratings)
    assert total_shuffle_and_output_bytes(tasks) < 18 * ratings.count()
    for key in EFFECT_KEYS:
        assert_same_rows(model.effects[key], expected.effects[key])


def test_evaluation_stays_within_io_budget(spark, setting, task_metrics):
    ratings = rating_log(spark)
    model = fit_effects(ratings.filter("user_id > 0"), EFFECT_KEYS[:2])
    eval_dfs = ratings, ratings.filter("user_id > 0")
    expected = [model.evaluate(df).first() for df in eval_dfs]
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with task_metrics() as tasks:
        assert_same_rows([model.evaluate(df).first() for df in eval_dfs], expected)
    assert total_shuffle_and_output_bytes(tasks) < 2 * 10 * ratings.count()


def test_variant_refit_stays_within_io_budget(spark, setting, task_metrics):
    ratings = rating_log(spark)
    expected = fit_effects(ratings, lam=2)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with task_metrics() as tasks:
        model = fit_variants(ratings, [Variant((2, 2, 2))]).model(0)
    assert total_shuffle_and_output_bytes(tasks) < 18 * ratings.count()
    for key in EFFECT_KEYS:
        assert_same_rows(model.effects[key], expected.effects[key])
