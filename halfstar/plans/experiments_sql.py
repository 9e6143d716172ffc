"""DuckDB reference queries for the experiment jobs."""

from halfstar.plans.inputs_sql import (
    DEV_HOLDOUT,
    FACTS,
    MOVIE_AGE,
    REGULARIZED,
    RMSE,
    SPLITS,
    covered_split_sql,
    fitted,
    half_star_bin,
    floor_power_of_two,
    scored,
    snap_to_zero,
    variants,
)
from halfstar.plans.models_sql import COMPARED

_FALLBACK_RMSE = "sqrt(avg((rating - fallback) ** 2))"

CROSS_VALIDATE_LAMBDA = f"""
WITH {DEV_HOLDOUT},
folded AS (
    SELECT user_id, movie_id, movie_year, rating,
        ('0x' || md5(concat('1:fold:', user_id, '|', movie_id, '|', ts))[:8])::BIGINT % 5 AS fold
    FROM dev
),
other_folds AS NOT MATERIALIZED (SELECT * FROM {variants("folded", 205)} WHERE fold <> variant % 5),
own_fold AS (SELECT * FROM {variants("folded", 205)} WHERE fold = variant % 5),
{fitted("model", "other_folds", lam="(variant // 5) / 4")},
curve AS (
    SELECT step / 4 AS lam, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse
    FROM range(41) grid(step)
    LEFT JOIN (
        SELECT variant // 5 AS step, {_FALLBACK_RMSE} AS rmse
        FROM {scored("model", "own_fold")}
        GROUP BY variant
    ) USING (step)
    GROUP BY step
)
SELECT *, mean_rmse IS NOT NULL AND row_number() OVER (ORDER BY mean_rmse, lam) = 1 AS is_best
FROM curve"""

_LAM_MOVIE = "(variant // 5) * 2.5::DOUBLE"
_LAM_USER = "(variant % 5) * 2.5::DOUBLE"

TUNE_SEPARATE_PENALTIES = f"""
WITH {SPLITS}, {fitted("model", variants("train", 25), _LAM_MOVIE, _LAM_USER, "5")}
SELECT {_LAM_MOVIE} AS lam_movie, {_LAM_USER} AS lam_user, rmse,
    rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, variant) = 1 AS is_best
FROM range(25) grid(variant)
LEFT JOIN (
    SELECT variant, {RMSE} AS rmse FROM {scored("model", variants("test", 25))} GROUP BY variant
) USING (variant)"""


def _seed_score_sql(seed: int) -> str:
    return f"""(
WITH {covered_split_sql("facts", "dev", "holdout", "outer", seed)}, {fitted("model", variants("dev"))}
SELECT {seed} AS seed, count(*) AS n_holdout,
    (SELECT count(*) FROM dev_marked WHERE picked AND NOT held) AS n_returned, {RMSE} AS rmse
FROM {scored("model", variants("holdout"))}
)"""


SPLIT_SEED_STABILITY = f"WITH {FACTS} " + " UNION ALL ".join(
    map(_seed_score_sql, range(1, 6))
)


def _unpivot_extras_sql(relation: str) -> str:
    return f"""(
    SELECT rating, prediction, unnest(['genres', 'month', 'age']) AS extra,
        unnest([genres, strftime(rating_time, '%Y-%m'), ({MOVIE_AGE})::VARCHAR]) AS level
    FROM {scored("model", variants(relation))}
)"""


COMPARE_EXTRA_EFFECTS = f"""
WITH {REGULARIZED},
extras AS (
    SELECT extra, level, sum(rating - prediction) / (count(*) + 5) AS effect
    FROM {_unpivot_extras_sql("train")}
    GROUP BY extra, level
),
scores AS (
    SELECT t.extra, sqrt(avg((rating - prediction - coalesce(effect, 0)) ** 2)) AS rmse
    FROM {_unpivot_extras_sql("test")} t
    LEFT JOIN extras e ON e.extra = t.extra AND e.level IS NOT DISTINCT FROM t.level
    GROUP BY t.extra
)
SELECT extra, (SELECT count(*) FROM extras e WHERE e.extra = tried.extra) AS n_groups, rmse,
    rmse / nullif((SELECT {RMSE} FROM predicted), 0) AS ratio
FROM (VALUES ('genres'), ('month'), ('age')) tried(extra) LEFT JOIN scores USING (extra)"""

YEARLY_BACKTEST = f"""
WITH {FACTS},
dated AS (SELECT *, year(rating_time) AS variant FROM facts WHERE rating_time IS NOT NULL),
earlier AS (
    SELECT later.variant, user_id, movie_id, movie_year, rating
    FROM dated JOIN (SELECT DISTINCT variant FROM dated) later ON dated.variant < later.variant
),
{fitted("model", "earlier")}
SELECT variant::INT AS year, n_fit, count(*) AS n_scored, count(*) FILTER (cold) AS n_cold,
    {_FALLBACK_RMSE} AS rmse, sqrt(avg((rating - fallback) ** 2) FILTER (NOT cold)) AS warm_rmse
FROM {scored("model", "dated")}
WHERE n_fit IS NOT NULL
GROUP BY variant, n_fit"""

ERROR_BY_SUPPORT = f"""
WITH {SPLITS}, {fitted("model", variants("train", 2), lam="variant * 5")}
SELECT side, {floor_power_of_two("support")} AS bucket, count(*) FILTER (variant = 0) AS n,
    sqrt(avg(error) FILTER (variant = 0)) AS plain_rmse,
    sqrt(avg(error) FILTER (variant = 1)) AS shrunk_rmse
FROM (
    SELECT variant, (rating - prediction) ** 2 AS error,
        unnest(['user', 'movie']) AS side, unnest([user_n, movie_n]) AS support
    FROM {scored("model", variants("test", 2))}
)
GROUP BY side, bucket"""

PREDICTION_CALIBRATION = f"""
WITH {REGULARIZED}
SELECT {half_star_bin("prediction")} AS center, count(*) AS n, avg(prediction) AS mean_prediction,
    avg(rating) AS mean_rating, {RMSE} AS rmse,
    sqrt(avg((rating - least(greatest(prediction, 0.5), 5)) ** 2)) AS clamped_rmse
FROM predicted
GROUP BY center"""

MODEL_GAIN_SIGNIFICANCE = f"""
WITH {COMPARED}, {fitted("refit", variants("train"), lam="(SELECT lam FROM tuned_best)")},
shrunk AS (
    SELECT variant, user_id, movie_id, movie_year, rating, prediction AS last
    FROM {scored("refit", variants("test"))}
),
steps AS (
    SELECT rating, unnest([2, 3, 4, 5]) AS step,
        unnest(['movie', 'movie_user', 'movie_user_year', 'regularized']) AS method,
        [mu, mu + movie_effect, mu + movie_effect + user_effect, prediction, last] AS guesses
    FROM {scored("plain", "shrunk")}
)
SELECT step, method, count(*) AS n, {snap_to_zero("avg(fall)")} AS gain,
    stddev_samp(fall) / sqrt(count(*)) AS standard_error,
    gain > 1.96 * standard_error AS significant,
    if(step = 5, (SELECT lam FROM tuned_best), 0) AS lam
FROM (
    SELECT *, (rating - guesses[step - 1]) ** 2 - (rating - guesses[step]) ** 2 AS fall FROM steps
)
GROUP BY step, method"""

LARGEST_PREDICTION_ERRORS = f"""
WITH {REGULARIZED}
SELECT user_id, movie_id, rating, ts, prediction, movie_effect, user_effect, year_effect,
    user_n, movie_n, title
FROM predicted
ORDER BY round(abs(rating - prediction), 9) DESC, user_id, movie_id, rating, ts
LIMIT 20"""


def _backfit_pass_sql(number: int) -> str:
    """Build the `pass<number>` CTE, which refits the previous pass's three effects in order."""
    relation = f"pass{number - 1}"
    for effect, key in {"m": "movie_id", "u": "user_id", "y": "movie_year"}.items():
        relation = f"""(
    SELECT * EXCLUDE (new) REPLACE (new AS {effect}, abs(new - {effect}) AS {effect}_change) FROM (
        SELECT *, sum(rating - mu - (m + u + y - {effect})) FILTER (trains) OVER same
            / (count(*) FILTER (trains) OVER same + 5) AS new
        FROM {relation} WINDOW same AS (PARTITION BY {key})
    )
)"""
    return f"pass{number} AS MATERIALIZED {relation}"


_BACKFIT_PASSES = range(1, 11)

BACKFIT_ROUNDS = f"""
WITH {SPLITS},
pass0 AS (
    SELECT user_id, movie_id, movie_year, rating, trains, (SELECT avg(rating) FROM train) AS mu,
        0e0 AS m, 0e0 AS u, 0e0 AS y, 0e0 AS m_change, 0e0 AS u_change, 0e0 AS y_change
    FROM (SELECT *, true AS trains FROM train UNION ALL SELECT *, false FROM test)
),
{", ".join(map(_backfit_pass_sql, _BACKFIT_PASSES))}""" + " UNION ALL ".join(
    f"""
    SELECT {number} AS round,
        sqrt(avg((rating - mu - m - u - y) ** 2) FILTER (trains)) AS train_rmse,
        sqrt(avg((rating - mu - m - u - y) ** 2) FILTER (NOT trains)) AS test_rmse,
        max(greatest(m_change, u_change, y_change)) AS max_change
    FROM pass{number}""" for number in _BACKFIT_PASSES
)
