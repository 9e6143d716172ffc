"""Test variance components and bootstrap intervals on simulated ratings with known parameters."""

import numpy as np
import pandas as pd
import pytest

from halfstar.operators.diagnostics import bootstrap_rmse
from halfstar.operators.variance import compute_variance_components
from halfstar.plans.experiments import (
    bootstrap_rmse_interval,
    estimate_variance_components,
)
from halfstar.plans.experiments_sql import SPLIT_SEED_STABILITY
from halfstar.runtime import map_concurrently
from tests.support import to_sorted_rows, run_sql


def test_recovers_true_variances_with_skewed_keys(spark):
    rng, n = np.random.default_rng(11), 90_000
    movie_ids = np.where(rng.random(n) < 1 / 3, 0, rng.integers(0, 3000, n))
    user_ids = np.where(rng.random(n) < 0.02, 0, rng.integers(0, 9000, n))
    years = movie_ids % 300
    stddevs = {"movie": 0.4, "user": 0.5, "year": 0.3, "noise": 0.8}
    ratings = 3.5 + rng.normal(0, stddevs["noise"], n)
    for name, keys in {"movie": movie_ids, "user": user_ids, "year": years}.items():
        ratings += rng.normal(0, stddevs[name], keys.max() + 1)[keys]
    ratings_pdf = pd.DataFrame(
        {
            "movie_id": movie_ids,
            "user_id": user_ids,
            "movie_year": years,
            "rating": ratings,
        }
    )

    components_df = compute_variance_components(spark.createDataFrame(ratings_pdf))

    estimates = {row.component: row for row in components_df.collect()}
    assert {
        name: row.variance**0.5 for name, row in estimates.items()
    } == pytest.approx(stddevs, 0.1)
    assert estimates["user"].penalty == pytest.approx(0.8**2 / 0.5**2, rel=0.2)
    assert sum(row.share for row in estimates.values()) == pytest.approx(1)
    assert (estimates["year"].n_levels, estimates["noise"].n_levels) == (300, n)


def test_variance_components_on_edge_case_and_empty_inputs(spark, odd_dir, empty_dir):
    estimates = {
        row.component: row
        for row in estimate_variance_components(spark, odd_dir).collect()
    }
    assert estimates["noise"].share > 0.8 and all(
        row.variance >= 0 for row in estimates.values()
    )
    empty_estimates = (
        estimate_variance_components(spark, empty_dir).drop("component").collect()
    )
    assert empty_estimates == [(0, 0.0, None, None)] * 4


def test_bootstrap_interval_matches_theory_and_resamples_duplicates_independently(
    spark,
):
    rng, n = np.random.default_rng(12), 9000
    ratings_pdf = pd.DataFrame({"user_id": np.arange(n), "rating": rng.normal(3, 1, n)})
    ratings_pdf.iloc[: n // 3] = (0, 4.5)
    squared_errors = (ratings_pdf["rating"] - 3) ** 2
    rmse = squared_errors.mean() ** 0.5
    standard_error = squared_errors.std(ddof=0) / (2 * rmse * n**0.5)
    scored_df = spark.createDataFrame(
        ratings_pdf.assign(movie_id=1, ts=1, prediction=3.0)
    )

    interval = bootstrap_rmse(scored_df).first()

    assert (interval.n, interval.rmse) == (n, pytest.approx(rmse))
    expected = [rmse - 1.96 * standard_error, rmse + 1.96 * standard_error]
    assert [interval.low, interval.high] == pytest.approx(
        expected, abs=0.5 * standard_error
    )
    assert bootstrap_rmse(scored_df.repartition(7)).first() == interval


def test_bootstrap_interval_contains_holdout_rmse(spark, odd_dir, empty_dir):
    _, n_holdout, _, rmse = to_sorted_rows(run_sql(odd_dir, SPLIT_SEED_STABILITY))[0]
    [interval], empty_result = map_concurrently(
        spark,
        lambda data_dir: bootstrap_rmse_interval(spark, data_dir).collect(),
        [odd_dir, empty_dir],
    )
    assert (interval.n, interval.rmse) == (n_holdout, pytest.approx(rmse))
    assert interval.low < interval.rmse < interval.high
    assert empty_result == []
