"""DuckDB reference queries for the exploration jobs."""

from halfstar.plans.inputs_sql import FACTS, MOVIE_AGE, floor_power_of_two

_KEY_TOTALS = """
key_totals AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n, sum(rating) AS total FROM facts GROUP BY id
    UNION ALL SELECT 'movie', movie_id, count(*), sum(rating) FROM facts GROUP BY movie_id
)"""

GENRE_BREAKDOWN = f"""
WITH {FACTS}
SELECT genre, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM facts LEFT JOIN movie_genres USING (movie_id)
GROUP BY genre"""

TOP_MOVIES_PER_GENRE = f"""
WITH {FACTS},
scores AS (
    SELECT movie_id, title, count(*) AS n, mu + sum(rating - mu) / (count(*) + 5) AS score,
        avg(rating) AS plain
    FROM (SELECT *, avg(rating) OVER () AS mu FROM facts)
    GROUP BY movie_id, title, mu
)
SELECT genre,
    (row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id))::INT AS rank,
    movie_id, title, n, score,
    row_number() OVER (PARTITION BY genre ORDER BY round(plain, 9) DESC, movie_id) AS raw_rank
FROM scores JOIN movie_genres USING (movie_id)
QUALIFY rank <= 10"""

ACTIVITY_DISTRIBUTION = f"""
WITH {FACTS}, {_KEY_TOTALS}
SELECT side, {floor_power_of_two("n")} AS bucket, count(*) AS n_keys, sum(n)::BIGINT AS n_ratings,
    sum(n) / (SELECT count(*) FROM facts) AS share, sum(total) / sum(n) AS mean_rating
FROM key_totals
GROUP BY side, bucket"""

APPROX_HEAVY_KEYS = f"""
WITH {FACTS}, {_KEY_TOTALS}
SELECT side, id, n FROM key_totals WHERE n >= (SELECT count(*) FROM facts) * 0.0015::DOUBLE"""

MONTHLY_RATING_TREND = f"""
WITH {FACTS},
dated AS (
    SELECT *, month = min(month) OVER (PARTITION BY user_id) AS is_new
    FROM (SELECT *, date_trunc('month', rating_time)::DATE AS month FROM facts)
    WHERE month IS NOT NULL
)
SELECT month, count(*) AS n, count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (is_new) AS n_new_users, avg(rating) AS mean_rating,
    sum(sum(rating)) OVER past_year / sum(count(*)) OVER past_year AS trailing_mean
FROM dated
GROUP BY month
WINDOW past_year AS (ORDER BY month RANGE BETWEEN INTERVAL 11 MONTHS PRECEDING AND CURRENT ROW)"""

RATING_BY_MOVIE_AGE = f"""
WITH {FACTS}
SELECT ({MOVIE_AGE})::INT AS age, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
    avg(rating) AS mean_rating
FROM facts
GROUP BY 1"""

MOVIE_SCORE_HISTORY = f"""
WITH {FACTS}
SELECT user_id, movie_id, rating, ts, count(*) OVER earlier AS n_before,
    mu + coalesce(sum(rating - mu) OVER earlier, 0) / (count(*) OVER earlier + 5) AS score_before
FROM (SELECT *, avg(rating) OVER () AS mu FROM facts)
WINDOW earlier AS (
    PARTITION BY movie_id ORDER BY ts
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
)"""
