"""Robustness experiments: cross-validation, grid search, split seeds, extra effects, backtests."""

from __future__ import annotations

import itertools
import statistics
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from halfstar.functions.numbers import rmse
from halfstar.functions.times import epoch_to_date
from halfstar.operators.effects import (
    DEFAULT_PENALTY,
    EffectsModel,
    compute_group_effects,
    require_finite_label,
)
from halfstar.operators.joins import lookup_join
from halfstar.operators.sampling import HashOrder
from halfstar.operators.scoring import Fold, FoldErrors, score_folds
from halfstar.operators.splitting import split_many_with_coverage
from halfstar.operators.tuning import (
    DEFAULT_GRID,
    VARIANTS_PER_FIT,
    argmin_score,
    evaluate_variants,
)
from halfstar.operators.variants import Variant
from halfstar.runtime import literal_table, materialize, repartition_if_small
from halfstar.sources.tables import USER_MOVIE_KEY

FOLD_HEX_DIGITS = 8

# Each fold adds three columns to a joined row, and whole-stage codegen is limited to 100 fields.
FOLDS_PER_FIT = 20


def cross_validate(
    ratings: DataFrame,
    grid: Sequence[float] = DEFAULT_GRID,
    n_folds: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cross-validate each penalty in `grid` over hash-assigned folds.

    Returns `[lam, mean_rmse, sd_rmse, is_best]`. Unseen keys get a zero effect.
    """
    spark, grid = ratings.sparkSession, sorted(set(grid))
    fold_col = HashOrder(seed, "fold").integer(FOLD_HEX_DIGITS) % n_folds
    with_fold = materialize(ratings.withColumn("fold", fold_col).drop("ts"))
    with_fold = require_finite_label(with_fold, "rating")
    folds = [
        Fold(f"fold != {fold_id}", f"fold = {fold_id}") for fold_id in range(n_folds)
    ]
    scores_by_fold = [[] for _ in folds]
    for start in range(0, len(grid), VARIANTS_PER_FIT):
        penalties = [(lam, lam, lam) for lam in grid[start : start + VARIANTS_PER_FIT]]
        for scores, errors in zip(
            scores_by_fold, _score_folds_in_batches(with_fold, folds, penalties)
        ):
            scores += map(errors.rmse, range(len(penalties)))
    scores_by_lam = [
        [score for score in scores if score is not None]
        for scores in zip(*scores_by_fold)
    ]
    means = [statistics.fmean(scores) if scores else None for scores in scores_by_lam]
    std_devs = [
        statistics.stdev(scores) if len(scores) > 1 else None
        for scores in scores_by_lam
    ]
    schema = "lam DOUBLE, mean_rmse DOUBLE, sd_rmse DOUBLE, is_best BOOLEAN"
    return literal_table(
        spark, zip(grid, means, std_devs, _flag_best_score(means)), schema
    )


def search_penalty_pairs(
    train: DataFrame,
    test: DataFrame,
    grid: Sequence[float],
    lam_year: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Grid-search the movie and user penalties, returning `[lam_movie, lam_user, rmse, is_best]`."""
    pairs = list(itertools.product(sorted(grid), repeat=2))
    scores = evaluate_variants(
        train, test, [Variant((*pair, lam_year)) for pair in pairs]
    ).scores
    results = [
        (*pair, score, is_best)
        for pair, score, is_best in zip(pairs, scores, _flag_best_score(scores))
    ]
    schema = "lam_movie DOUBLE, lam_user DOUBLE, rmse DOUBLE, is_best BOOLEAN"
    return literal_table(train.sparkSession, results, schema)


def score_by_seed(
    ratings: DataFrame, seeds: Sequence[int], lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Evaluate a new holdout split per seed, returning `[seed, n_holdout, n_returned, rmse]`."""
    results = []
    for start in range(0, len(seeds), FOLDS_PER_FIT):
        seed_batch = seeds[start : start + FOLDS_PER_FIT]
        with_splits = split_many_with_coverage(
            ratings, [HashOrder(seed) for seed in seed_batch], ["movie_year", "rating"]
        )
        masks = [1 << i for i in range(len(seed_batch))]
        sample_sizes = with_splits.selectExpr(
            *(f"count_if((picked & {mask}) != 0)" for mask in masks)
        ).first()
        folds = [
            Fold(f"(held_out & {mask}) = 0", f"(held_out & {mask}) != 0")
            for mask in masks
        ]
        fold_errors = score_folds(
            require_finite_label(with_splits, "rating"), folds, [(lam, lam, lam)]
        )
        for seed, n_sampled, errors in zip(seed_batch, sample_sizes, fold_errors):
            results.append(
                (
                    seed,
                    errors.n_scored(),
                    n_sampled - errors.n_scored(),
                    errors.scores()[0],
                )
            )
    schema = "seed INT, n_holdout BIGINT, n_returned BIGINT, rmse DOUBLE"
    return literal_table(ratings.sparkSession, results, schema)


def evaluate_extra_effects(
    model: EffectsModel, train: DataFrame, test: DataFrame, extras: Mapping[str, Column]
) -> DataFrame:
    """Evaluate each named grouping separately as an additional effect on top of `model`.

    Returns `[extra, n_groups, rmse, ratio]`, where `ratio` is relative to the RMSE of `model`.
    """

    def unpivot_extras(residuals: DataFrame) -> DataFrame:
        levels = [level.cast("string").alias(name) for name, level in extras.items()]
        return residuals.select("residual", *levels).unpivot(
            "residual", list(extras), *group_keys
        )

    group_keys = ["extra", "level"]
    train_residuals = unpivot_extras(model.residuals(train, trained_on=True))
    effects = materialize(compute_group_effects(train_residuals, group_keys, model.lam))
    rmse_with_extra = rmse(col("residual"), coalesce("effect", lit(0.0)))
    ratio = try_divide(rmse_with_extra, rmse(col("residual"), lit(0.0)))
    test_by_extra = lookup_join(
        unpivot_extras(model.residuals(test)), effects, group_keys
    ).groupBy("extra")
    extra_names = literal_table(train.sparkSession, zip(extras), "extra STRING")
    return (
        extra_names.join(
            effects.groupBy("extra").agg(count("*").alias("n_groups")), "extra", "left"
        )
        .join(
            test_by_extra.agg(rmse_with_extra.alias("rmse"), ratio.alias("ratio")),
            "extra",
            "left",
        )
        .fillna({"n_groups": 0})
    )


def backtest_by_year(ratings: DataFrame, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Evaluate each calendar year with a model fitted on all earlier years.

    Unseen keys get a zero effect. Models for many years are fitted in one batch, so each rating is
    scanned a fixed number of times per batch rather than once for every later year.
    """
    with_year = ratings.withColumn("year", F.year(epoch_to_date(col("ts")))).dropna(
        subset=["year"]
    )
    with_year = materialize(repartition_if_small(with_year.drop("ts")))
    years = sorted(row.year for row in with_year.select("year").distinct().collect())[
        1:
    ]
    folds = [Fold(f"year < {year}", f"year = {year}") for year in years]
    fold_errors = _score_folds_in_batches(
        require_finite_label(with_year, "rating"), folds, [(lam, lam, lam)]
    )
    results, n_warm_keys = [], len(USER_MOVIE_KEY)
    for year, errors in zip(years, fold_errors):
        row_counts = (
            errors.n_fitted,
            errors.n_scored(),
            errors.n_scored() - errors.n_scored(n_warm_keys),
        )
        results.append((year, *row_counts, errors.rmse(0), errors.rmse(0, n_warm_keys)))
    schema = "year INT, n_fit BIGINT, n_scored BIGINT, n_cold BIGINT, rmse DOUBLE, warm_rmse DOUBLE"
    return literal_table(ratings.sparkSession, results, schema)


def _score_folds_in_batches(
    ratings: DataFrame, folds: Sequence[Fold], penalties: Sequence[Sequence[float]]
) -> Iterator[FoldErrors]:
    for start in range(0, len(folds), FOLDS_PER_FIT):
        yield from score_folds(ratings, folds[start : start + FOLDS_PER_FIT], penalties)


def _flag_best_score(scores: Sequence[float | None]) -> list[bool]:
    best_index = argmin_score(scores)
    return [index == best_index for index in range(len(scores))]
