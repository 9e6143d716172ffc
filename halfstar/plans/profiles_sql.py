"""DuckDB reference queries for the output of the profiling jobs."""

from halfstar.plans.inputs_sql import DEV_HOLDOUT, FACTS, half_star_bin

_SPLIT_NAMES = ("dev", "holdout")
_COLUMN_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
}

DESCRIBE_SPLITS = f"WITH {DEV_HOLDOUT}" + " UNION ALL ".join(
    f"""
    SELECT '{split}' AS split, '{column}' AS column_name, {position} AS position,
        '{data_type}' AS data_type, count(*) AS n_rows, count(DISTINCT {column}) AS n_distinct
    FROM {split}"""
    for split in _SPLIT_NAMES
    for position, (column, data_type) in enumerate(_COLUMN_TYPES.items(), start=1)
)

SUMMARIZE_SPLITS = f"WITH {DEV_HOLDOUT}" + " UNION ALL ".join(
    f"""
    SELECT '{split}' AS split, '{column}' AS column_name, count(*) AS n,
        count(*) - count({column}) AS n_missing, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS median, avg(x) AS mean, quantile_cont(x, 0.75) AS q3,
        max(x) AS max_value
    FROM (SELECT *, {"NULL" if data_type == "string" else column}::DOUBLE AS x FROM {split})"""
    for split in _SPLIT_NAMES
    for column, data_type in _COLUMN_TYPES.items()
)

PREVIEW_SPLITS = f"WITH {DEV_HOLDOUT}" + " UNION ALL ".join(
    f"(SELECT '{split}' AS split, * FROM {split} ORDER BY user_id, movie_id, ts, rating LIMIT 6)"
    for split in _SPLIT_NAMES
)

_MISSING_COUNTS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({column} IS NULL OR ('{column}' = 'rating' AND isnan(rating))) AS n_missing
    FROM ratings LEFT JOIN movies USING (movie_id)""" for column in _COLUMN_TYPES)

CHECK_MISSING_VALUES = f"""
SELECT *, max(n_missing) OVER () > 0 AS any_missing FROM ({_MISSING_COUNTS})"""

RATINGS_PER_RELEASE_YEAR = f"""
WITH {DEV_HOLDOUT} SELECT movie_year, count(*) AS n FROM dev GROUP BY movie_year"""

HISTOGRAM = f"""
occupied AS (SELECT {half_star_bin("rating")} AS center, count(*) AS n FROM dev GROUP BY center),
bins AS (
    SELECT center, coalesce(n, 0) AS n, (SELECT avg(rating) FROM dev) AS overall_mean
    FROM (
        SELECT unnest(generate_series((min(center) * 2)::BIGINT, (max(center) * 2)::BIGINT)) / 2
            AS center
        FROM occupied
    ) LEFT JOIN occupied USING (center)
)"""

RATING_HISTOGRAM = f"WITH {DEV_HOLDOUT}, {HISTOGRAM} SELECT * FROM bins"

ATTACH_YEAR_GROUP_SIZE = f"""
WITH {FACTS}
SELECT user_id, movie_id, rating, ts, movie_year, count(*) OVER (PARTITION BY movie_year) AS n
FROM facts"""
