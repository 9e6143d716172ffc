"""Test that batch scoring matches fitting each model separately and shuffles no effect tables."""

import collections
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from halfstar.operators.scoring import Fold, score_folds
from halfstar.operators.tuning import DEFAULT_GRID, sweep_penalty
from halfstar.runtime import literal_table, materialize


def rating_log(spark, n_rows=40_000):
    """Generate eight ratings per user across 200 movies and 20 release years."""
    movie_id = pmod(xxhash64("id"), lit(200))
    columns = {
        "user_id": col("id") % (n_rows // 8),
        "movie_id": movie_id,
        "rating": pmod(F.hash("id"), lit(10)) / 2,
        "ts": pmod(F.hash("id", "id"), lit(400_000_000)).cast("bigint"),
        "movie_year": (movie_id % 20).cast("string"),
    }
    return materialize(
        spark.range(n_rows, numPartitions=2).withColumns(columns).drop("id")
    )


def total_shuffle_and_output_bytes(tasks):
    return sum(task.bytes_shuffled + task.bytes_written for task in tasks)


def plain_scores(train, test, penalties):
    """Return test RMSEs for the mean and each added effect. Rows are `(*keys, rating, fold)`."""
    mu = statistics.fmean(row[3] for row in train)
    effects = []

    def residual(row):
        return (
            row[3]
            - mu
            - sum(
                effect_by_key.get(key, 0.0) for effect_by_key, key in zip(effects, row)
            )
        )

    def rmse():
        return math.sqrt(statistics.fmean(residual(row) ** 2 for row in test))

    scores = [rmse()]
    for stage, lam in enumerate(penalties):
        groups = collections.defaultdict(list)
        for row in train:
            groups[row[stage]].append(residual(row))
        effects.append(
            {
                key: sum(residuals) / (len(residuals) + lam)
                for key, residuals in groups.items()
            }
        )
        scores.append(rmse())
    return scores


@pytest.mark.parametrize("busy", [None, 2**62 + 1])
def test_fold_scores_match_reference_with_null_unseen_and_hot_keys(
    spark, setting, busy
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng, rows = random.Random(1), []
    for _ in range(600):
        movie = rng.randrange(150)
        user = rng.choice([None, 0, 0, 0, *range(120)])
        user = busy if rng.random() < 0.4 else user
        year = str(movie % 90) if movie % 9 else None
        rows.append(
            (movie or None, user, year, rng.randrange(10) / 2, rng.randrange(3))
        )
    schema = (
        "movie_id BIGINT, user_id BIGINT, movie_year STRING, rating DOUBLE, fold INT"
    )
    folds = [Fold(f"fold < {fold_id}", f"fold = {fold_id}") for fold_id in range(3)]
    penalties = [(0, 0, 0), (1, 4, 9)]

    results = score_folds(literal_table(spark, rows, schema), folds, penalties)

    assert results[0].scores("zero") == [None] * 5
    for fold_id in (1, 2):
        train, test = [r for r in rows if r[4] < fold_id], [
            r for r in rows if r[4] == fold_id
        ]
        baseline, regularized = (plain_scores(train, test, lams) for lams in penalties)
        errors = results[fold_id]
        assert errors.scores("zero") == pytest.approx(
            [baseline[3], regularized[3], *baseline[:3]], 1e-12
        )
        assert errors.scores() == [None, None, pytest.approx(baseline[0]), None, None]
        warm_rows = [
            r
            for r in test
            if all(r[i] in {train_row[i] for train_row in train} for i in (0, 1))
        ]
        assert (errors.n_fitted, errors.n_scored(2)) == (len(train), len(warm_rows))


def test_sweep_io_does_not_scale_with_grid_size(spark, task_metrics):
    ratings_df, io_bytes = rating_log(spark), []
    for grid in ([5], DEFAULT_GRID):
        with task_metrics() as tasks:
            sweep_penalty(ratings_df, ratings_df, grid)
        io_bytes.append(total_shuffle_and_output_bytes(tasks))
    assert io_bytes[1] < 1.5 * io_bytes[0]


def test_sweep_without_broadcast_shuffles_packed_ratings_once(
    spark, setting, task_metrics
):
    ratings_df = rating_log(spark).withColumn(
        "user_id", when(col("ts") % 3 > 0, col("user_id"))
    )
    train_df = ratings_df.filter("ts % 10 > 0 AND movie_id > 0")
    test_df = ratings_df.filter("ts % 10 = 0")
    expected = sweep_penalty(train_df, test_df, [0, 5], cold_start="zero").trials.scores
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with task_metrics() as tasks:
        scores = sweep_penalty(
            train_df, test_df, [0, 5], cold_start="zero"
        ).trials.scores
    assert scores == pytest.approx(expected, 1e-12)
    assert total_shuffle_and_output_bytes(tasks) < 12 * ratings_df.count()
