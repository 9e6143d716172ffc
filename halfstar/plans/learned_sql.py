"""Brute-force DuckDB reference query for the item-based neighbourhood model."""

from halfstar.plans.inputs_sql import REGULARIZED, RMSE, scored, variants

NEIGHBOUR_RATING_MODEL = f"""
WITH {REGULARIZED},
cells AS MATERIALIZED (
    SELECT *, sqrt(sum(x * x) OVER (PARTITION BY movie_id)) AS norm
    FROM (
        SELECT user_id, movie_id, avg(rating - prediction) AS x
        FROM {scored("model", variants("train"))}
        GROUP BY user_id, movie_id
    )
),
links AS MATERIALIZED (
    SELECT a.movie_id, b.movie_id AS neighbour_id, sum(a.x * b.x / a.norm / b.norm) AS similarity
    FROM cells a JOIN cells b USING (user_id)
    WHERE a.movie_id <> b.movie_id AND a.norm > 0 AND b.norm > 0
    GROUP BY a.movie_id, b.movie_id
    HAVING count(*) >= 5 AND round(similarity, 9) > 0
),
corrections AS (
    SELECT t.user_id, t.movie_id, count(*) AS n_neighbours,
        sum(similarity * x) / (sum(similarity) + 0.1) AS correction
    FROM (SELECT DISTINCT user_id, movie_id FROM test) t
    JOIN cells c ON c.user_id = t.user_id
    JOIN links l ON l.movie_id = t.movie_id AND l.neighbour_id = c.movie_id
    GROUP BY t.user_id, t.movie_id
),
corrected AS (
    SELECT user_id, movie_id, rating, ts, prediction AS baseline,
        coalesce(n_neighbours, 0) AS n_neighbours,
        prediction + coalesce(correction, 0) AS prediction
    FROM predicted LEFT JOIN corrections USING (user_id, movie_id)
)
SELECT *, (SELECT {RMSE} FROM corrected) AS rmse FROM corrected"""
