"""DuckDB reference queries for the first-run output of the serving jobs."""

from halfstar.plans.inputs_sql import (
    PUBLISHED_MODEL,
    fitted,
    list_effects_sql,
    scored,
    snap_to_zero,
    variants,
)

PUBLISH_MODEL = f"""WITH {PUBLISHED_MODEL} SELECT * FROM {list_effects_sql("model")}"""

REFRESH_MODEL = f"""
WITH {PUBLISHED_MODEL},
enlarged AS (
    SELECT user_id, movie_id, rating, movie_year FROM facts
    UNION ALL
    SELECT user_id, movie_id, rating, movie_year
    FROM (SELECT user_id, movie_id, rating, ts FROM feed EXCEPT SELECT * FROM ratings)
    LEFT JOIN catalogue USING (movie_id)
),
{fitted("refit", variants("enlarged"))}
SELECT term, level, fresh.n, fresh.n - coalesce(stale.n, 0) AS n_added, fresh.effect,
    stale.effect AS old_effect
FROM {list_effects_sql("refit")} fresh LEFT JOIN {list_effects_sql("model")} stale USING (term, level)"""


def _evaluate_model_sql(model_name: str) -> str:
    return f"""(
    SELECT (SELECT coalesce(max(n_fit), 0) FROM {model_name}_mean) AS n_fit, count(*) AS n_scored,
        count(*) FILTER (cold) AS n_cold, sqrt(avg((rating - fallback) ** 2)) AS rmse
    FROM {scored(model_name, variants("trial"))}
)"""


PROMOTE_BETTER_MODEL = f"""
WITH {PUBLISHED_MODEL},
added AS (
    SELECT user_id, movie_id, rating, movie_year,
        min(epoch_us(received_at)) < epoch_us(TIMESTAMP '2024-03-01') AS is_early
    FROM feed ANTI JOIN ratings USING (user_id, movie_id, rating, ts)
    LEFT JOIN catalogue USING (movie_id)
    GROUP BY user_id, movie_id, rating, ts, movie_year
),
trial AS (SELECT * FROM added WHERE NOT is_early),
enlarged AS (
    SELECT user_id, movie_id, rating, movie_year FROM facts
    UNION ALL SELECT * EXCLUDE (is_early) FROM added WHERE is_early
),
{fitted("refit", variants("enlarged"))},
stale AS {_evaluate_model_sql("model")},
fresh AS {_evaluate_model_sql("refit")},
verdict AS (SELECT coalesce(stale.rmse - fresh.rmse > 1e-9, false) AS wins FROM stale, fresh)
SELECT 'current' AS model, stale.*, NOT wins AS live FROM stale, verdict
UNION ALL SELECT 'candidate', fresh.*, wins FROM fresh, verdict"""

FOLD_IN_NEWCOMERS = f"""
WITH {PUBLISHED_MODEL},
incoming AS (
    SELECT user_id, movie_id, rating - (SELECT mu FROM model_mean) AS residual
    FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM feed)
),
new_movies AS (
    SELECT movie_id, count(*) AS n, sum(residual) / (count(*) + 5) AS effect
    FROM incoming ANTI JOIN model_movies USING (movie_id)
    GROUP BY movie_id
),
new_users AS (
    SELECT user_id, count(*) AS n,
        sum(residual - coalesce(movie_effect, new_movies.effect)) / (count(*) + 5) AS effect
    FROM incoming ANTI JOIN model_users USING (user_id)
    LEFT JOIN model_movies USING (movie_id) LEFT JOIN new_movies USING (movie_id)
    GROUP BY user_id
)
SELECT 'movie' AS term, movie_id AS id, n, {snap_to_zero("effect")} AS effect FROM new_movies
UNION ALL SELECT 'user', user_id, n, {snap_to_zero("effect")} FROM new_users"""

SCORED_REQUESTS = scored(
    "model", variants("score_requests LEFT JOIN catalogue USING (movie_id)")
)

SCORE_REQUEST_BATCH = f"""
WITH {PUBLISHED_MODEL}
SELECT request_id, user_effect IS NOT NULL AS known_user, movie_effect IS NOT NULL AS known_movie,
    prediction, fallback AS fallback_prediction
FROM {SCORED_REQUESTS}"""
