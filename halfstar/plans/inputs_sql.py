"""Shared SQL fragments for the DuckDB reference queries that the tests compare the jobs against.

The queries favour readability over performance: simple windows, simple joins and one copy of the
rows per model variant. Each block is a list of common table expressions (CTEs).
"""

IS_USABLE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)"
RATING_TIME = (
    "CASE WHEN ts BETWEEN 0 AND 253402300799 THEN make_timestamp(ts * 1000000) END"
)
MOVIE_AGE = (
    "year(rating_time) - CASE WHEN length(movie_year) = 4 THEN movie_year::INT END"
)
RMSE = "sqrt(avg((rating - prediction) ** 2))"

CATALOGUE = r"""
catalogue AS (
    SELECT *, nullif(regexp_extract(title, '\(([0-9]+)\)', 1), '') AS movie_year FROM movies
),
movie_genres AS (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> ''
)"""

FACTS = f"""{CATALOGUE},
facts AS (
    SELECT user_id, movie_id, rating, ts, title, genres, {RATING_TIME} AS rating_time, movie_year
    FROM ratings LEFT JOIN catalogue USING (movie_id)
    WHERE {IS_USABLE}
),
feed AS (SELECT * FROM rating_feed WHERE {IS_USABLE})"""


def snap_to_zero(expr: str) -> str:
    """Build an expression that replaces floating-point noise around zero with exactly zero."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def half_star_bin(expr: str) -> str:
    """Build an expression for the centre of the right-closed half-star bin containing `expr`."""
    return f"(ceil({expr} * 2 - 0.5) / 2 + 0.0)"


def floor_power_of_two(count_expr: str) -> str:
    """Build an expression that rounds a count down to a power of two."""
    return f"(1::BIGINT << (length(bin({count_expr})) - 1))"


def covered_split_sql(
    relation: str,
    train: str,
    held_out: str,
    salt: str,
    seed: int = 1,
    sample_divisor: int = 10,
) -> str:
    """Build CTEs that split `relation` into `train` and `held_out` by stratified sampling.

    `<train>_marked` flags which rows were sampled (`picked`) and which were held out (`held`).
    """
    return f"""
{train}_breaks AS (
    SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS cut FROM {relation}
),
{train}_sampled AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY stratum
        ORDER BY md5(concat('{seed}:{salt}:', user_id, '|', movie_id, '|', ts)), rating
    ) <= (count(*) OVER (PARTITION BY stratum) + {sample_divisor - 1}) // {sample_divisor} AS picked
    FROM (
        SELECT *,
            greatest((SELECT count(*) FROM {train}_breaks WHERE cut < rating) - 1, 0) AS stratum
        FROM {relation}
    )
),
{train}_marked AS MATERIALIZED (
    SELECT *, picked
        AND user_id IN (SELECT user_id FROM {train}_sampled WHERE NOT picked)
        AND movie_id IN (SELECT movie_id FROM {train}_sampled WHERE NOT picked) AS held
    FROM {train}_sampled
),
{train} AS (SELECT * EXCLUDE (stratum, picked, held) FROM {train}_marked WHERE NOT held),
{held_out} AS (SELECT * EXCLUDE (stratum, picked, held) FROM {train}_marked WHERE held)"""


DEV_HOLDOUT = f"""{FACTS}, {covered_split_sql("facts", "dev", "holdout", "outer")}"""
SPLITS = f"""{DEV_HOLDOUT}, {covered_split_sql("dev", "train", "test", "inner")}"""


def variants(relation: str, n: int = 1) -> str:
    """Build a subquery that replicates `relation` `n` times, indexed by a `variant` column."""
    return f"(SELECT *, unnest(range({n})) AS variant FROM {relation})"


def fitted(
    model: str,
    relation: str,
    lam: str = "5",
    lam_user: str = "",
    lam_year: str = "",
    mu: str = "",
) -> str:
    """Build the CTEs `<model>_mean`, `_movies`, `_users` and `_years`, fitted per `variant`.

    Outer joins prevent join reordering, which would cross join all users with all movies of a
    variant.
    """
    return f"""
{model}_mean AS (
    SELECT variant, count(*) AS n_fit, {mu or "avg(rating)"} AS mu FROM {relation} GROUP BY variant
),
{model}_movies AS (
    SELECT variant, movie_id, count(*) AS movie_n,
        sum(rating - mu) / (count(*) + {lam}) AS movie_effect
    FROM {relation} LEFT JOIN {model}_mean USING (variant)
    GROUP BY variant, movie_id
),
{model}_users AS (
    SELECT variant, user_id, count(*) AS user_n,
        sum(rating - mu - movie_effect) / (count(*) + {lam_user or lam}) AS user_effect
    FROM {relation} LEFT JOIN {model}_mean USING (variant)
    LEFT JOIN {model}_movies USING (variant, movie_id)
    GROUP BY variant, user_id
),
{model}_years AS (
    SELECT variant, coalesce(movie_year, 'none') AS year_level, count(*) AS year_n,
        sum(rating - mu - movie_effect - user_effect) / (count(*) + {lam_year or lam})
            AS year_effect
    FROM {relation} LEFT JOIN {model}_mean USING (variant)
    LEFT JOIN {model}_movies USING (variant, movie_id)
    LEFT JOIN {model}_users USING (variant, user_id)
    GROUP BY variant, year_level
)"""


def scored(model: str, relation: str) -> str:
    """Build a subquery adding each variant's effects, `prediction` and `fallback` to `relation`."""
    return f"""(
    SELECT r.*, n_fit, mu, movie_n, user_n, movie_effect, user_effect, year_effect,
        mu + movie_effect + user_effect + year_effect AS prediction,
        mu + coalesce(movie_effect, 0) + coalesce(user_effect, 0) + coalesce(year_effect, 0)
            AS fallback,
        movie_effect IS NULL OR user_effect IS NULL AS cold
    FROM {relation} r
    LEFT JOIN {model}_mean a ON a.variant = r.variant
    LEFT JOIN {model}_movies m ON m.variant = r.variant AND m.movie_id = r.movie_id
    LEFT JOIN {model}_users u ON u.variant = r.variant AND u.user_id = r.user_id
    LEFT JOIN {model}_years y
        ON y.variant = r.variant AND y.year_level = coalesce(r.movie_year, 'none')
)"""


def list_effects_sql(model: str) -> str:
    """Build a subquery with one `[term, level, n, effect]` row for the mean and for each effect."""
    return f"""(
    SELECT term, level, n, {snap_to_zero("effect")} AS effect FROM (
        SELECT 'mean' AS term, 'all' AS level, coalesce(max(n_fit), 0) AS n, max(mu) AS effect
        FROM {model}_mean
        UNION ALL SELECT 'movie', movie_id::VARCHAR, movie_n, movie_effect FROM {model}_movies
        UNION ALL SELECT 'user', user_id::VARCHAR, user_n, user_effect FROM {model}_users
        UNION ALL SELECT 'year', year_level, year_n, year_effect FROM {model}_years
    )
)"""


def tuning_curve(name: str, train: str, test: str) -> str:
    """Build the CTEs `<name>_curve` (RMSE at 41 penalties) and `<name>_best` (minimum, if any)."""
    return f"""{fitted(name, variants(train, 41), lam="variant / 4")},
{name}_curve AS (
    SELECT variant / 4 AS lam, rmse
    FROM range(41) grid(variant)
    LEFT JOIN (
        SELECT variant, {RMSE} AS rmse FROM {scored(name, variants(test, 41))} GROUP BY variant
    ) USING (variant)
),
{name}_best AS (SELECT * FROM {name}_curve WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1)"""


PUBLISHED_MODEL = f"""{FACTS}, {fitted("model", variants("facts"))}"""

REGULARIZED = f"""{SPLITS}, {fitted("model", variants("train"))},
predicted AS {scored("model", variants("test"))}"""
