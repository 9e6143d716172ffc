"""DuckDB reference queries for the output of the model jobs."""

from halfstar.plans.inputs_sql import (
    REGULARIZED,
    RMSE,
    SPLITS,
    fitted,
    scored,
    snap_to_zero,
    tuning_curve,
    variants,
)


def comparison(train: str, test: str, best_relation: str = "tuned_best") -> str:
    """Build the `comparison` CTE, which fits the five models on `train` and scores on `test`."""
    return f"""{tuning_curve("tuned", train, test)}, {fitted("plain", variants(train), lam="0")},
plain_scores AS (
    SELECT sqrt(avg((rating - mu) ** 2)) AS of_mean,
        sqrt(avg((rating - mu - movie_effect) ** 2)) AS of_movie,
        sqrt(avg((rating - mu - movie_effect - user_effect) ** 2)) AS of_user,
        {RMSE} AS of_year
    FROM {scored("plain", variants(test))}
),
comparison AS (
    SELECT *, rmse / nullif(lag(rmse) OVER (ORDER BY step), 0) AS ratio FROM (
        SELECT 1 AS step, 'mean' AS method, NULL::DOUBLE AS lam, of_mean AS rmse FROM plain_scores
        UNION ALL SELECT 2, 'movie', 0, of_movie FROM plain_scores
        UNION ALL SELECT 3, 'movie_user', 0, of_user FROM plain_scores
        UNION ALL SELECT 4, 'movie_user_year', 0, of_year FROM plain_scores
        UNION ALL SELECT 5, 'regularized', max(lam), max(rmse) FROM {best_relation}
    )
)"""


COMPARED = f"""{SPLITS}, {comparison("train", "test")}"""

_OUTER_LAM = "(SELECT lam FROM outer_best)"

HOLDOUT_TUNED = f"""{tuning_curve("outer", "dev", "holdout")},
{fitted("classic", variants("dev"), lam=_OUTER_LAM, mu="(SELECT avg(rating) FROM train)")},
holdout_tuned AS (
    SELECT {_OUTER_LAM} AS lam, mu, count(*) AS n_holdout,
        (SELECT rmse FROM outer_best) AS curve_rmse, {RMSE} AS rmse
    FROM {scored("classic", variants("holdout"))}
    GROUP BY mu
)"""

MEAN_MODEL = f"""
WITH {COMPARED}
SELECT 'mean' AS method, avg(rating) AS mu, count(*) AS n_train,
    (SELECT count(*) FROM test) AS n_test, (SELECT of_mean FROM plain_scores) AS rmse
FROM train"""

MOVIE_EFFECT_MODEL = f"""
WITH {COMPARED}
SELECT movie_id, movie_n AS n, {snap_to_zero("movie_effect")} AS effect,
    (SELECT of_movie FROM plain_scores) AS rmse
FROM plain_movies"""

USER_EFFECT_MODEL = f"""
WITH {COMPARED}
SELECT user_id, user_n AS n, {snap_to_zero("user_effect")} AS effect,
    (SELECT of_user FROM plain_scores) AS rmse
FROM plain_users"""

YEAR_EFFECT_MODEL = f"""
WITH {COMPARED}
SELECT nullif(year_level, 'none') AS movie_year, year_n AS n, {snap_to_zero("year_effect")} AS effect,
    (SELECT of_year FROM plain_scores) AS rmse
FROM plain_years"""

REGULARIZED_MODEL = f"""
WITH {REGULARIZED}
SELECT user_id, movie_id, rating, ts, prediction, (SELECT {RMSE} FROM predicted) AS rmse
FROM predicted"""

LAMBDA_SWEEP = f"""
WITH {COMPARED} SELECT *, lam IN (SELECT lam FROM tuned_best) AS is_best FROM tuned_curve"""

_INNER_LAM = "(SELECT lam FROM tuned_best)"

TUNE_AND_REFIT = f"""
WITH {COMPARED}, {fitted("refit", variants("train"), lam=_INNER_LAM)}
SELECT lam, (SELECT mu FROM refit_mean) AS mu, (SELECT count(*) FROM refit_movies) AS n_movies,
    (SELECT count(*) FROM refit_users) AS n_users, (SELECT count(*) FROM refit_years) AS n_years,
    (SELECT {RMSE} FROM {scored("refit", variants("train"))}) AS train_rmse,
    (SELECT {RMSE} FROM {scored("refit", variants("test"))}) AS test_rmse
FROM tuned_best"""

COMPARE_MODELS = f"WITH {COMPARED} SELECT * FROM comparison"

_AT_INNER_LAM = (
    "tuned_curve WHERE lam = (SELECT lam FROM inner_best) AND rmse IS NOT NULL"
)

COMPARE_MODELS_ON_HOLDOUT = f"""
WITH {SPLITS}, {tuning_curve("inner", "train", "test")},
{comparison("dev", "holdout", _AT_INNER_LAM)}
SELECT * FROM comparison"""

FINAL_EVALUATION = f"""
WITH {COMPARED}, {fitted("refit", variants("dev"), lam=_INNER_LAM)}
SELECT {_INNER_LAM} AS lam, mu, n_fit AS n_dev, count(*) AS n_holdout, {RMSE} AS rmse,
    {RMSE} < 0.86490 AS meets_target
FROM {scored("refit", variants("holdout"))}
WHERE {_INNER_LAM} IS NOT NULL
GROUP BY mu, n_fit"""

FINAL_EVALUATION_HOLDOUT_TUNED = (
    f"WITH {SPLITS}, {HOLDOUT_TUNED} SELECT * FROM holdout_tuned"
)
