"""DuckDB reference queries for the output of the sampling and splitting jobs."""

from halfstar.plans.inputs_sql import DEV_HOLDOUT, SPLITS

LABELLED_SPLITS = f"""{SPLITS},
labelled AS (
    SELECT *, 'train' AS split FROM train
    UNION ALL SELECT *, 'test' FROM test
    UNION ALL SELECT *, 'holdout' FROM holdout
)"""

SAMPLE_RATINGS = f"""
WITH {DEV_HOLDOUT}
SELECT user_id, movie_id, rating, ts, stratum::INT AS stratum, picked FROM dev_sampled"""

SPLIT_DEV_HOLDOUT = f"""
WITH {DEV_HOLDOUT}
SELECT user_id, movie_id, rating, ts, picked, if(held, 'holdout', 'dev') AS split FROM dev_marked"""

SPLIT_TRAIN_TEST_HOLDOUT = f"""
WITH {LABELLED_SPLITS} SELECT user_id, movie_id, rating, ts, movie_year, split FROM labelled"""

AUDIT_SPLITS = f"""
WITH {LABELLED_SPLITS}
SELECT split, count(*) AS n, count(*) / (SELECT count(*) FROM labelled) AS share,
    count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    avg(rating) AS mean_rating,
    count(*) FILTER (
        user_id NOT IN (SELECT user_id FROM train) OR movie_id NOT IN (SELECT movie_id FROM train)
    ) AS n_uncovered,
    count(*) FILTER (split <> 'train' AND trained) AS n_leaked
FROM labelled
LEFT JOIN (SELECT DISTINCT user_id, movie_id, true AS trained FROM train) USING (user_id, movie_id)
GROUP BY split"""
