"""Jobs that fit the five rating models, tune the penalty and run the final evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.functions.numbers import snap_to_zero, rmse
from halfstar.operators.effects import (
    EFFECT_KEYS,
    DEFAULT_PENALTY,
    TARGET_RMSE,
    fit_effects,
)
from halfstar.operators.serving import load_model, save_model
from halfstar.operators.splitting import Splits
from halfstar.operators.tuning import (
    DEFAULT_GRID_RANGE,
    compare_steps,
    build_comparison_table,
    fit_final_model,
    build_lambda_grid,
    sweep_penalty,
)
from halfstar.plans.inputs import get_study_splits
from halfstar.runtime import (
    run_concurrently,
    literal_table,
    materialize,
    resolve_output_dir,
)
from halfstar.sources.store import Table, TableSet
from halfstar.sources.tables import RATING_COLUMNS


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline model, which predicts the training mean for every test rating."""
    train, test, _ = get_study_splits(spark, data_dir, need_years=False)
    model = fit_effects(train, keys=[])
    return model.evaluate(test).select(
        lit("mean").alias("method"),
        lit(model.mu).cast("double").alias("mu"),
        lit(model.n).cast("bigint").alias("n_train"),
        col("n").alias("n_test"),
        "rmse",
    )


def movie_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mean plus unregularised movie effects; return the effects with the test RMSE."""
    return _report_last_effect(
        get_study_splits(spark, data_dir, need_years=False), EFFECT_KEYS[:1]
    )


def user_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unregularised user effects to the movie model; return them with the test RMSE."""
    return _report_last_effect(
        get_study_splits(spark, data_dir, need_years=False), EFFECT_KEYS[:2]
    )


def year_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unregularised release-year effects to the user model; return them with the test RMSE."""
    return _report_last_effect(get_study_splits(spark, data_dir), EFFECT_KEYS)


def regularized_model(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit regularised movie, user and year effects, and predict every test rating."""
    train, test, _ = get_study_splits(spark, data_dir)
    predictions = fit_effects(train, lam=lam).predict(test)
    scored = materialize(predictions.select(*RATING_COLUMNS, "prediction"))
    rmse_df = scored.agg(rmse(col("rating"), col("prediction")))
    return scored.withColumn("rmse", rmse_df.scalar())


def lambda_sweep(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = DEFAULT_GRID_RANGE
) -> DataFrame:
    """Return the test RMSE for each penalty in `grid`, given as `(start, stop, step)`."""
    train, test, _ = get_study_splits(spark, data_dir)
    return sweep_penalty(train, test, build_lambda_grid(*grid)).curve()


def tune_and_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Sequence[float] = DEFAULT_GRID_RANGE,
) -> DataFrame:
    """Tune the penalty on test, save the curve and best model, and evaluate the reloaded model."""
    out_dir = resolve_output_dir(spark, out_dir)
    schema = (
        "lam DOUBLE, mu DOUBLE, n_movies BIGINT, n_users BIGINT, n_years BIGINT, "
        "train_rmse DOUBLE, test_rmse DOUBLE"
    )
    train, test, _ = get_study_splits(spark, data_dir)
    sweep = sweep_penalty(train, test, build_lambda_grid(*grid))
    Table(spark, f"{out_dir}/tuning_curve").replace(sweep.curve())
    if sweep.best_lam is None:
        return literal_table(spark, [], schema)
    save_model(spark, sweep.model(sweep.best_lam), f"{out_dir}/tuned_model")
    model = load_model(spark, f"{out_dir}/tuned_model")
    metrics = run_concurrently(
        spark,
        *(effect_df.count for effect_df in model.effects.values()),
        lambda: model.evaluate(train).first().rmse,
        lambda: model.evaluate(test).first().rmse,
    )
    return literal_table(spark, [(model.lam, model.mu, *metrics)], schema)


def compare_models(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = DEFAULT_GRID_RANGE
) -> DataFrame:
    """Return the test RMSE of the five models in order, each with its ratio to the previous one."""
    train, test, _ = get_study_splits(spark, data_dir)
    sweep = sweep_penalty(train, test, build_lambda_grid(*grid))
    unregularized_model = None if 0 in sweep.grid else fit_effects(train, lam=0.0)
    return build_comparison_table(
        spark, compare_steps(sweep, test, plain=unregularized_model)
    )


def compare_models_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five models on dev and holdout to check whether their ranking generalises.

    The regularised model reuses the penalty tuned on train and test, so it may not be best here.
    """
    splits = get_study_splits(spark, data_dir)
    lam = sweep_penalty(splits.train, splits.test).best_lam
    holdout_sweep, unregularized_model = run_concurrently(
        spark,
        lambda: sweep_penalty(splits.dev, splits.holdout, [] if lam is None else [lam]),
        lambda: fit_effects(splits.dev, lam=0.0),
    )
    return build_comparison_table(
        spark, compare_steps(holdout_sweep, splits.holdout, plain=unregularized_model)
    )


def final_evaluation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Sequence[float] = DEFAULT_GRID_RANGE,
) -> DataFrame:
    """Compute the unbiased final RMSE: tune on test, refit on dev and evaluate once on holdout."""
    out_dir = resolve_output_dir(spark, out_dir)
    result = fit_final_model(
        get_study_splits(spark, data_dir), grid=build_lambda_grid(*grid)
    )
    model, rows = result.model, []
    if result.n_holdout:
        save_model(spark, model, f"{out_dir}/final_model")
        meets_target = result.rmse < TARGET_RMSE
        rows.append(
            (model.lam, model.mu, model.n, result.n_holdout, result.rmse, meets_target)
        )
    schema = "lam DOUBLE, mu DOUBLE, n_dev BIGINT, n_holdout BIGINT, rmse DOUBLE, meets_target BOOLEAN"
    return Table(spark, f"{out_dir}/final_result").replace(
        literal_table(spark, rows, schema)
    )


def final_evaluation_holdout_tuned(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Sequence[float] = DEFAULT_GRID_RANGE,
) -> DataFrame:
    """Compute the final RMSE using the study's classic protocol.

    The penalty is tuned on the holdout set, so the result is optimistically biased.
    """
    result = fit_final_model(
        get_study_splits(spark, data_dir), "holdout", build_lambda_grid(*grid)
    )
    model, rows = result.model, []
    if result.n_holdout:
        rows.append(
            (model.lam, model.mu, result.n_holdout, result.sweep.best_rmse, result.rmse)
        )
    schema = "lam DOUBLE, mu DOUBLE, n_holdout BIGINT, curve_rmse DOUBLE, rmse DOUBLE"
    tables = {
        "curve": result.sweep.curve(),
        "result": literal_table(spark, rows, schema),
    }
    table_set = TableSet(spark, f"{resolve_output_dir(spark, out_dir)}/holdout_tuning")
    return table_set.replace(tables).read("result")


def _report_last_effect(splits: Splits, keys: Sequence[str]) -> DataFrame:
    """Return the last key's unregularised effects, with the full model's test RMSE on every row."""
    model = fit_effects(splits.train, keys, lam=0.0)
    test_rmse = model.evaluate(splits.test).first().rmse
    return model.effects[keys[-1]].withColumns(
        {"effect": snap_to_zero(col("effect")), "rmse": lit(test_rmse).cast("double")}
    )
