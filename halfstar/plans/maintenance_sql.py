"""DuckDB reference queries for the first-run output of the maintenance jobs."""

from halfstar.plans.ingest_sql import PARSED_CATALOGUE
from halfstar.plans.inputs_sql import FACTS

VALIDATE_RATINGS = """
WITH judged AS (
    SELECT
        user_id IS NULL OR movie_id IS NULL OR ts IS NULL OR rating IS NULL OR isnan(rating)
            AS missing,
        coalesce(NOT isnan(rating) AND rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10), false)
            AS off_scale,
        coalesce(ts <= 0 OR ts > 253402300799, false) AS bad_time,
        movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies) AS unlisted,
        row_number() OVER (PARTITION BY user_id, movie_id, rating, ts) > 1 AS is_copy
    FROM ratings
)
SELECT unnest(['missing', 'off_scale', 'bad_time', 'unlisted', 'copy', 'faulty', 'clean']) AS rule,
    unnest([
        count(*) FILTER (missing), count(*) FILTER (off_scale), count(*) FILTER (bad_time),
        count(*) FILTER (unlisted), count(*) FILTER (is_copy),
        count(*) FILTER (faulty), count(*) FILTER (NOT faulty)
    ]) AS n_rows
FROM (SELECT *, missing OR off_scale OR bad_time OR unlisted OR is_copy AS faulty FROM judged)"""

AUDIT_RELEASE_YEARS = r"""
SELECT movie_id, candidates[1] AS movie_year, candidates[-1] AS last_candidate,
    len(candidates)::INT AS n_candidates,
    CASE WHEN len(candidates) = 0 THEN 'missing' WHEN len(candidates) > 1 THEN 'ambiguous'
        WHEN length(candidates[1]) <> 4 THEN 'odd' ELSE 'ok' END AS status,
    (SELECT count(*) FROM ratings r WHERE r.movie_id = m.movie_id) AS n_ratings
FROM (
    SELECT movie_id, regexp_extract_all(coalesce(title, ''), '\(([0-9]+)\)', 1) AS candidates
    FROM movies
) m"""

COVERED_FEED_ROWS = """
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at)
FROM rating_feed f
WHERE EXISTS (SELECT 1 FROM ratings r WHERE r.user_id IS NOT DISTINCT FROM f.user_id)
    AND EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id IS NOT DISTINCT FROM f.movie_id)"""

APPEND_NEW_FEED_ROWS = """
SELECT *, 'log' AS origin FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, ts, 'feed'
FROM rating_feed f
WHERE NOT EXISTS (
    SELECT 1 FROM ratings r
    WHERE r.user_id IS NOT DISTINCT FROM f.user_id AND r.movie_id IS NOT DISTINCT FROM f.movie_id
        AND r.rating IS NOT DISTINCT FROM f.rating AND r.ts IS NOT DISTINCT FROM f.ts
)"""

MERGE_CURRENT_RATINGS = f"""
WITH {FACTS},
both_sides AS (
    SELECT user_id, movie_id, rating, ts, true AS logged FROM facts
    UNION ALL SELECT user_id, movie_id, rating, ts, false FROM feed
)
SELECT user_id, movie_id, rating, ts,
    CASE WHEN logged THEN 'kept'
        WHEN bool_or(logged) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
        ELSE 'inserted' END AS action
FROM both_sides
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC, logged DESC
) = 1"""

UPSERT_CATALOGUE = f"""
WITH {PARSED_CATALOGUE},
winners AS (
    SELECT * FROM parsed_catalogue WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
)
SELECT movie_id, coalesce(w.title, m.title) AS title, coalesce(w.genres, m.genres) AS genres,
    CASE WHEN m.movie_id IS NULL THEN 'inserted'
        WHEN w.movie_id IS NULL OR (w.title = m.title AND w.genres = m.genres) THEN 'kept'
        ELSE 'updated' END AS action
FROM movies m FULL JOIN winners w USING (movie_id)"""
