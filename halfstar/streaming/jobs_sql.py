"""DuckDB reference queries for each streaming job's output after all input is processed."""

from halfstar.plans.inputs_sql import (
    FACTS,
    PUBLISHED_MODEL,
    RATING_TIME,
    half_star_bin,
    scored,
    snap_to_zero,
    variants,
)
from halfstar.plans.serving_sql import SCORED_REQUESTS

STREAM_FIRST_DELIVERIES = f"""
WITH {FACTS}
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
    count(*) OVER (PARTITION BY event_id) AS n_deliveries,
    count(DISTINCT (user_id, movie_id, rating, ts)) OVER (PARTITION BY event_id) > 1 AS conflicting
FROM feed
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY received_at, ts, user_id, movie_id, rating
) = 1"""

STREAM_DAILY_HISTOGRAM = f"""
WITH {FACTS}
SELECT rating_time::DATE AS day, {half_star_bin("rating")} AS center, count(*) AS n,
    count(*) FILTER (epoch_us(received_at) > epoch_us(rating_time + INTERVAL 24 HOURS)) AS n_late
FROM (SELECT *, {RATING_TIME} AS rating_time FROM feed)
WHERE rating_time IS NOT NULL
GROUP BY day, center"""

STREAM_MOVIE_EFFECTS = f"""
WITH {PUBLISHED_MODEL}
SELECT movie_id, movie_n AS n, mu, {snap_to_zero("movie_effect")} AS effect
FROM model_movies JOIN model_mean USING (variant)"""

STREAM_CURRENT_MOVIE_MEANS = f"""
WITH {FACTS}
SELECT movie_id, count(*) AS n_users, avg(rating) AS mean_rating, max(ts) AS last_ts
FROM (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
)
GROUP BY movie_id"""

STREAM_SCORE_REQUESTS = f"""
WITH {PUBLISHED_MODEL}
SELECT request_id, user_id, movie_id, make_timestamp(epoch_us(requested_at)) AS requested_at,
    fallback AS prediction, cold
FROM {SCORED_REQUESTS}"""

STREAM_ERROR_MONITOR = f"""
WITH {PUBLISHED_MODEL}
SELECT make_timestamp(epoch_us(received_at))::DATE AS day, count(*) AS n,
    count(*) FILTER (cold) AS n_cold, avg(rating) AS mean_rating, avg(fallback) AS mean_prediction,
    sqrt(avg((rating - fallback) ** 2)) AS rmse, rmse < 0.86490 AS meets_target
FROM {scored("model", variants("feed LEFT JOIN catalogue USING (movie_id)"))}
GROUP BY day"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {FACTS}
SELECT request_id, user_id, movie_id, rating, ts
FROM score_requests JOIN feed USING (user_id, movie_id)
WHERE ts::HUGEINT * 1000000 - epoch_us(requested_at) BETWEEN 0 AND 168 * 3600 * 1000000::BIGINT
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, rating) = 1"""
