"""Experiments on the regularised model: alternative penalties, splits, effects and solvers."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc, unix_date, when

from halfstar.functions.times import epoch_to_date, movie_age
from halfstar.operators import diagnostics, experiments
from halfstar.operators.backfitting import backfit, fit_jointly, compute_learning_curve
from halfstar.operators.effects import DEFAULT_PENALTY, fit_effects
from halfstar.operators.facts import attach_catalogue
from halfstar.operators.serving import effect_rows, load_model, save_model
from halfstar.operators.tuning import (
    build_step_predictions,
    build_lambda_grid,
    sweep_penalty,
)
from halfstar.operators.variance import compute_variance_components
from halfstar.plans.inputs import (
    catalogue,
    get_dev_and_holdout,
    ratings_with_year,
    get_study_splits,
)
from halfstar.runtime import resolve_output_dir


def cross_validate_lambda(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Select the penalty by cross-validation on the dev set instead of a single test split."""
    dev, _ = get_dev_and_holdout(spark, data_dir)
    return experiments.cross_validate(dev, n_folds=n_folds)


def tune_separate_penalties(
    spark: SparkSession, data_dir: str, step: float = 2.5
) -> DataFrame:
    """Grid-search separate movie and user penalties instead of one shared value."""
    train, test, _ = get_study_splits(spark, data_dir)
    return experiments.search_penalty_pairs(train, test, build_lambda_grid(step=step))


def split_seed_stability(
    spark: SparkSession, data_dir: str, n_seeds: int = 5
) -> DataFrame:
    """Measure how the holdout RMSE varies with the split seed."""
    return experiments.score_by_seed(
        ratings_with_year(spark, data_dir), range(1, n_seeds + 1)
    )


def compare_extra_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate genres, rating month and movie age as candidates for a fourth effect."""
    train, test, _ = get_study_splits(spark, data_dir)
    model = fit_effects(train)
    movies = catalogue(spark, data_dir)
    train, test = (attach_catalogue(df, movies, "genres") for df in (train, test))
    extra_features = {
        "genres": col("genres"),
        "month": unix_date(trunc(epoch_to_date(col("ts")), "month")),
        "age": movie_age(col("ts"), col("movie_year")),
    }
    return experiments.evaluate_extra_effects(model, train, test, extra_features)


def yearly_backtest(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Score the model on each calendar year after fitting it on the earlier years only."""
    return experiments.backtest_by_year(ratings_with_year(spark, data_dir), lam)


def error_by_support(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compare RMSE with and without regularisation, by training row count per user or movie."""
    train, test, _ = get_study_splits(spark, data_dir)
    return diagnostics.compute_rmse_by_support(train, test, lam)


def prediction_calibration(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compare predicted and actual ratings per prediction bin, with and without clamping."""
    train, test, _ = get_study_splits(spark, data_dir)
    return diagnostics.calibration(fit_effects(train, lam=lam).predict(test))


def model_gain_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run paired significance tests between each of the five models and its predecessor."""
    train, test, _ = get_study_splits(spark, data_dir)
    sweep = sweep_penalty(train, test)
    unregularized, regularized = sweep.models(0.0, sweep.best_lam or 0.0)
    predictions = {
        **build_step_predictions(unregularized),
        "regularized": col("prediction"),
    }
    scored_df = unregularized.attach(regularized.predict(test)).withColumns(predictions)
    lam = when(col("method") == "regularized", regularized.lam).otherwise(0.0)
    return diagnostics.compute_paired_gains(scored_df, list(predictions)).withColumn(
        "lam", lam
    )


def largest_prediction_errors(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Return the `k` test ratings with the largest absolute error, with their fitted effects."""
    train, test, _ = get_study_splits(spark, data_dir)
    worst_df = diagnostics.get_worst_predictions(fit_effects(train), test, k)
    return attach_catalogue(worst_df, catalogue(spark, data_dir), "title")


def bootstrap_rmse_interval(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the holdout RMSE to distinguish gains from noise."""
    dev, holdout = get_dev_and_holdout(spark, data_dir)
    return diagnostics.bootstrap_rmse(fit_effects(dev, lam=lam).predict(holdout))


def backfit_rounds(spark: SparkSession, data_dir: str, n_passes: int = 10) -> DataFrame:
    """Run backfitting and report the train and test RMSE after each pass."""
    train, test, _ = get_study_splits(spark, data_dir)
    return compute_learning_curve(
        list(itertools.islice(backfit(train), n_passes)), train, test
    )


def fit_joint_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit and store the effects by penalised least squares, which one pass only approximates."""
    path = f"{resolve_output_dir(spark, out_dir)}/joint_model"
    save_model(spark, fit_jointly(ratings_with_year(spark, data_dir), lam), path)
    return effect_rows(load_model(spark, path))


def estimate_variance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the movie, user, year and residual variance components and derive the penalties."""
    return compute_variance_components(ratings_with_year(spark, data_dir))
