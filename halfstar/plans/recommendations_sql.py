"""Brute-force DuckDB reference queries for the output of the recommendation jobs."""

from halfstar.plans.inputs_sql import PUBLISHED_MODEL, REGULARIZED, scored, variants

_CANDIDATES = """
candidates AS (
    SELECT variant, movie_id, movie_n, movie_effect + year_effect AS appeal
    FROM model_movies
    JOIN (SELECT movie_id, coalesce(movie_year, 'none') AS year_level FROM catalogue)
        USING (movie_id)
    JOIN model_years USING (variant, year_level)
)"""

RECOMMEND_UNSEEN_MOVIES = f"""
WITH {PUBLISHED_MODEL}, {_CANDIDATES}
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY round(appeal, 9) DESC, movie_id))::INT
        AS rank,
    movie_id, mu + appeal + user_effect AS prediction
FROM model_users JOIN model_mean USING (variant) JOIN candidates USING (variant)
ANTI JOIN facts USING (user_id, movie_id)
QUALIFY rank <= 10"""

RECOMMEND_BY_GENRE_TASTE = f"""
WITH {PUBLISHED_MODEL}, {_CANDIDATES},
favourites AS (
    SELECT user_id, genre
    FROM {scored("model", variants("facts"))} JOIN movie_genres USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY round(sum(rating - prediction) / (count(*) + 5), 9) DESC, genre
    ) = 1
)
SELECT user_id, genre,
    (row_number() OVER (PARTITION BY user_id ORDER BY round(appeal, 9) DESC, movie_id))::INT
        AS rank,
    movie_id
FROM favourites JOIN movie_genres USING (genre) JOIN candidates USING (movie_id)
ANTI JOIN facts USING (user_id, movie_id)
QUALIFY rank <= 5"""

SIMILAR_MOVIES = f"""
WITH {PUBLISHED_MODEL},
cells AS (
    SELECT *, sqrt(sum(x * x) OVER (PARTITION BY movie_id)) AS norm
    FROM (
        SELECT user_id, movie_id, avg(rating - prediction) AS x
        FROM {scored("model", variants("facts"))}
        GROUP BY user_id, movie_id
    )
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
        sum(a.x * b.x / a.norm / b.norm) AS similarity
    FROM cells a JOIN cells b USING (user_id)
    WHERE a.movie_id <> b.movie_id AND a.norm > 0 AND b.norm > 0
    GROUP BY a.movie_id, b.movie_id
)
SELECT movie_id,
    (row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id
    ))::INT AS rank,
    neighbour_id, n_common, similarity
FROM pairs
WHERE n_common >= 5 AND round(similarity, 9) > 0
QUALIFY rank <= 10"""


def _ranking_metrics_sql(ranker: str, score_expr: str) -> str:
    return f"""
SELECT '{ranker}' AS ranker, count(*) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
    avg(hits / 10) AS precision_at_10, avg(hits / n_liked) AS recall_at_10
FROM (
    SELECT count(hit) AS hits, count(*) AS n_liked
    FROM liked LEFT JOIN (
        SELECT user_id, movie_id, true AS hit
        FROM (SELECT DISTINCT user_id, 0 AS variant FROM liked) JOIN candidates USING (variant)
        ANTI JOIN train USING (user_id, movie_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {score_expr} DESC, movie_id) <= 10
    ) USING (user_id, movie_id)
    GROUP BY user_id
)"""


EVALUATE_RECOMMENDATIONS = f"""
WITH {REGULARIZED}, {_CANDIDATES},
liked AS (
    SELECT user_id, movie_id FROM test WHERE rating >= 4 EXCEPT SELECT user_id, movie_id FROM train
)
{_ranking_metrics_sql("effects", "round(appeal, 9)")} UNION ALL {_ranking_metrics_sql("popularity", "movie_n")}"""
