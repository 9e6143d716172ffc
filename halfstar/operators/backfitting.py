"""Iteratively fit movie, user and year effects towards the penalised least-squares optimum.

Each movie has a single year, so both movie and year effects can be derived from per-movie sums.
An iteration therefore needs only one scan of the ratings, which stay partitioned into user blocks:
each block receives its movies' offsets, fits its users and returns the residual sum per movie.
"""

from __future__ import annotations

import dataclasses
import itertools
import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from halfstar.functions.numbers import rmse, regularised_effect
from halfstar.operators.blocks import UserBlocks, UserFitFn
from halfstar.operators.chunks import Block, distinct, to_numpy_columns
from halfstar.operators.effects import (
    EFFECT_KEYS,
    DEFAULT_PENALTY,
    EffectsModel,
    compute_group_totals,
    require_finite_label,
)
from halfstar.operators.joins import LookupSpec, lookup_join, lookup_join_all
from halfstar.operators.rows import union_by_name
from halfstar.runtime import (
    iterate_with_scratch_cleanup,
    literal_table,
    map_concurrently,
    materialize,
    materialize_all,
)

# Pickle this module's task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 500

_MOMENTS_SCHEMA = (
    "fitted BOOLEAN, n BIGINT, mean DOUBLE, squares DOUBLE, step INT, change DOUBLE"
)

# Metric values keyed by the model's index in a sequence. Unknown values may be omitted.
MetricByStep = dict[int, float | None]


@dataclasses.dataclass(frozen=True)
class BackfitIteration(EffectsModel):
    """A model with user effects fitted on `train` against `offsets` (one `effect` per movie).

    The user effects are computed lazily from those two tables. `year_shifts` has columns
    `[movie_year, shift]` and holds the change in each year's effect after the users were fitted.
    """

    train: DataFrame
    offsets: DataFrame
    year_shifts: DataFrame


def backfit(train: DataFrame, lam: float = DEFAULT_PENALTY) -> Iterator[EffectsModel]:
    """Yield the model after each pass over movies, users and years, starting from zero effects.

    Each effect is refitted on the residuals from the latest values of the other two. The first
    model matches the result of `fit_effects`.
    """
    baseline, centered = _center_ratings(train, lam)
    movie_sums = materialize(_sum_residuals_by_movie(centered))
    years = movie_sums.groupBy("movie_year").agg(
        F.sum("n").alias("n"), lit(0.0).alias("effect")
    )
    with _build_user_blocks(centered).kept() as blocks:
        while True:
            users, movie_sums = _refit_movies_and_users(
                blocks, movie_sums, years, baseline
            )
            years = materialize(_year_effects(movie_sums, lam, "year_effect"))
            shifts = years.selectExpr("movie_year", "effect - year_effect AS shift")
            model = _build_model(baseline, movie_sums, users, years)
            yield BackfitIteration(
                **vars(model),
                train=train,
                offsets=_compute_movie_offsets(movie_sums),
                year_shifts=shifts,
            )


def fit_jointly(
    ratings: DataFrame, lam: float = DEFAULT_PENALTY, tolerance: float = 2e-3
) -> EffectsModel:
    """Minimise the squared error plus `lam` times the squared effects, holding the mean fixed.

    Given the user effects, the movie and year effects have a closed-form joint optimum. Using it
    avoids the slow convergence of updating these correlated effects in turn. The fit stops when
    refitting any single effect would change it by less than `tolerance`.
    """
    if lam <= 0:
        raise ValueError("without a positive penalty the joint effects are not unique")
    materialized = materialize(ratings.select(*EFFECT_KEYS, "rating"), compact=True)
    baseline, centered = _center_ratings(materialized, lam)
    blocks = _build_user_blocks(centered)
    n = col("n")
    total = col("total")
    optimal_year_effect = F.sum(total / (n + lam)) / (1 + F.sum(n / (n + lam)))

    def refit(state: Sequence[DataFrame]) -> Sequence[DataFrame]:
        by_year = state[0].groupBy("movie_year")
        years = materialize(
            by_year.agg(F.sum(n).alias("n"), optimal_year_effect.alias("effect"))
        )
        users, movie_sums = _refit_movies_and_users(blocks, state[0], years, baseline)
        return movie_sums, users, years

    iterations = iterate_with_scratch_cleanup(
        ratings.sparkSession, refit, [materialize(_sum_residuals_by_movie(centered))]
    )
    with blocks.kept():
        for movie_sums, users, years in itertools.islice(iterations, MAX_ITERATIONS):
            if _max_refit_change(movie_sums, lam) < tolerance:
                return _build_model(baseline, movie_sums, materialize(users), years)
    raise RuntimeError(f"the joint fit did not converge in {MAX_ITERATIONS} iterations")


def compute_learning_curve(
    models: Sequence[EffectsModel], train: DataFrame, test: DataFrame
) -> DataFrame:
    """Score successive models together and return `[round, train_rmse, test_rmse, max_change]`."""
    all_backfit_on_train = all(
        isinstance(model, BackfitIteration) and model.train is train for model in models
    )
    can_score_in_blocks = (
        all_backfit_on_train and len({model.lam for model in models}) == 1
    )
    train_rmse, test_rmse, *changes = (
        _score_iterations if can_score_in_blocks else _score_models
    )(models, train, test)
    rows = []
    for i in range(len(models)):
        max_change = max(
            (by_step[i] for by_step in changes if i in by_step), default=None
        )
        rows.append((i + 1, train_rmse.get(i), test_rmse.get(i), max_change))
    schema = "round INT, train_rmse DOUBLE, test_rmse DOUBLE, max_change DOUBLE"
    return literal_table(train.sparkSession, rows, schema)


def _score_models(
    models: Sequence[EffectsModel], train: DataFrame, test: DataFrame
) -> list[MetricByStep]:
    """Compute train RMSE, test RMSE and each key's max change by joining all effect tables."""
    steps = range(len(models))
    histories = materialize_all(
        *(_build_effect_history([m.effects[k] for m in models], k) for k in EFFECT_KEYS)
    )
    offset_exprs = ", ".join(
        " + ".join(f"{key}_{i}" for key in EFFECT_KEYS) for i in steps
    )

    def compute_rmse_by_step(ratings: DataFrame) -> MetricByStep:
        joined = lookup_join_all(ratings, map(LookupSpec, histories, EFFECT_KEYS))
        scored = joined.selectExpr(
            "rating", f"posexplode(array({offset_exprs})) AS (step, offset)"
        )
        rmse_expr = rmse(col("rating"), col("offset") + lit(models[0].mu))
        return dict(scored.groupBy("step").agg(rmse_expr).collect())

    rmse_by_split = map_concurrently(
        train.sparkSession, compute_rmse_by_step, [train, test]
    )
    return [*rmse_by_split, *map(_max_effect_changes, histories)]


def _score_iterations(
    passes: Sequence[BackfitIteration], train: DataFrame, test: DataFrame
) -> list[MetricByStep]:
    """Compute the same metrics as `_score_models` without building user effect tables.

    Each block fits its own user effects and subtracts them locally.
    """
    offsets, movies, years = materialize_all(
        _build_effect_history([model.offsets for model in passes], "movie_id"),
        *(
            _build_effect_history([model.effects[k] for model in passes], k)
            for k in ("movie_id", "movie_year")
        ),
    )
    columns = [*EFFECT_KEYS, col("rating").cast("double")]
    mu = passes[0].mu or 0.0
    splits = {True: train, False: test}.items()
    ratings = union_by_name(
        *(df.select(*columns, lit(is_train).alias("fitted")) for is_train, df in splits)
    )
    blocks = UserBlocks(ratings, width=len(passes))
    fit_users = _make_user_fitter(blocks, offsets, passes[0])
    schema = f"movie_year {dict(ratings.dtypes)['movie_year']}, {_MOMENTS_SCHEMA}"
    moments = blocks.visit(
        lambda block: _compute_block_moments(block, fit_users(block), mu),
        schema,
        offsets,
    )

    # Year effects were refitted after user effects, which shifts all of a year's residuals equally.
    shifts = (
        model.year_shifts.withColumn("step", lit(i)) for i, model in enumerate(passes)
    )
    moments, shifts = materialize_all(moments, union_by_name(*shifts))
    rmse_expr = expr(
        "sqrt(sum(squares + n * pow(mean - nvl(shift, double('NaN')), 2)) / sum(n))"
    )
    grouped = lookup_join(moments, shifts, ["movie_year", "step"]).groupBy(
        "fitted", "step"
    )
    rmse_by_split = {True: {}, False: {}}
    user_changes = {}
    for is_train, step, score, change in grouped.agg(
        rmse_expr, F.max("change")
    ).collect():
        rmse_by_split[is_train][step] = None if math.isnan(score) else score
        if is_train:
            user_changes[step] = change
    return [
        *rmse_by_split.values(),
        user_changes,
        *map(_max_effect_changes, (movies, years)),
    ]


def _max_effect_changes(history: DataFrame) -> MetricByStep:
    effect_cols = history.columns[1:]
    change_exprs = [
        f"max(abs({new} - {old}))" for old, new in zip(["0", *effect_cols], effect_cols)
    ]
    max_changes = history.selectExpr(*change_exprs).first()
    return {
        step: change for step, change in enumerate(max_changes) if change is not None
    }


def _center_ratings(ratings: DataFrame, lam: float) -> tuple[EffectsModel, DataFrame]:
    """Return the mean-only baseline model and the ratings with their keys and residuals."""
    validated = require_finite_label(ratings, "rating").select(*EFFECT_KEYS, "rating")
    mu, n = validated.agg(avg("rating"), count("*")).first()
    baseline = EffectsModel(mu, float(lam), n, {})
    return baseline, baseline.residuals(validated)


def _build_user_blocks(ratings: DataFrame) -> UserBlocks:
    return UserBlocks(ratings.select("user_id", "movie_id", "rating"), width=1)


def _compute_movie_offsets(movies: DataFrame) -> DataFrame:
    return movies.selectExpr("movie_id", "effect + year_effect AS effect")


def _sum_residuals_by_movie(residuals: DataFrame) -> DataFrame:
    return compute_group_totals(residuals, ["movie_id", "movie_year"], "residual")


def _movie_effect(lam: float) -> Column:
    return regularised_effect(col("total"), col("n"), col("year_effect"), lam)


def _refit_movies_and_users(
    blocks: UserBlocks, movie_sums: DataFrame, years: DataFrame, baseline: EffectsModel
) -> tuple[DataFrame, DataFrame]:
    """Refit movie effects from `movie_sums` and `years`, refit user effects, then re-aggregate.

    Returns the user effects and the updated per-movie sums. In the latter, `total` is the residual
    sum after subtracting the mean and user effects, and `effect` and `year_effect` are the values
    the users were fitted against.
    """
    year_effects = years.selectExpr("movie_year", "effect AS year_effect")
    movies = lookup_join(movie_sums.drop("year_effect"), year_effects, "movie_year")
    movies = movies.withColumn("effect", _movie_effect(baseline.lam)).drop("total")
    fit_users = _make_user_fitter(blocks, _compute_movie_offsets(movies), baseline)
    mu = baseline.mu

    def compute_terms(
        batch: pa.RecordBatch, user_values: list, user_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        return _compute_residuals(mu, batch, user_values[1:], user_indices)

    totals = blocks.movie_values(
        _compute_movie_offsets(movies), fit_users, compute_terms, list, ["total"]
    )
    movie_sums = materialize(movies.join(totals, "movie_id"))
    users = blocks.user_values(
        _compute_movie_offsets(movie_sums), fit_users, ["n", "effect"]
    )
    return users.withColumn("n", col("n").cast("bigint")), movie_sums


def _make_user_fitter(
    blocks: UserBlocks, offsets: DataFrame, model: EffectsModel
) -> UserFitFn:
    """Build a function returning each user's training row count and effect per offset column."""
    mu, lam = model.mu or 0.0, model.lam

    def compute_terms(
        batch: pa.RecordBatch, movie_offsets: list, movie_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        has_train_flag = "fitted" in batch.column_names
        is_train = (
            np.asarray(batch["fitted"]) if has_train_flag else np.ones(len(batch), bool)
        )
        yield is_train
        yield from (
            np.where(is_train, residuals, 0.0)
            for residuals in _compute_residuals(mu, batch, movie_offsets, movie_indices)
        )

    def solve(sums: list[np.ndarray]) -> list[np.ndarray]:
        regularised_n = np.where(sums[0] > 0, sums[0], np.nan) + lam
        return [sums[0], *(total / regularised_n for total in sums[1:])]

    return blocks.user_fit(offsets, compute_terms, solve)


def _compute_residuals(
    mu: float, batch: pa.RecordBatch, effects: list[np.ndarray], key_indices: np.ndarray
) -> Iterator[np.ndarray]:
    centered = np.asarray(batch["rating"]) - mu
    return (centered - effect[key_indices] for effect in effects)


def _compute_block_moments(
    block: Block, user_values: list[np.ndarray], mu: float
) -> Iterator[list]:
    """Yield residual moments by year, split and step, with the max change in user effects.

    Residuals are taken after subtracting the mean, movie offsets and user effects. The columns are
    the year followed by `_MOMENTS_SCHEMA`.
    """
    years = distinct(block.rows["movie_year"])
    groups = distinct(pa.array(2 * years.of_row + np.asarray(block.rows["fitted"])))
    (year_indices, is_train), n = np.divmod(groups.ids.to_numpy(), 2), np.bincount(
        groups.of_row
    )
    step_residuals = _compute_residuals(
        mu, block.rows, to_numpy_columns(block.movies.values), block.movies.of_row
    )
    for step, (residuals, old_effects, new_effects) in enumerate(
        zip(step_residuals, [0.0, *user_values[1:]], user_values[1:])
    ):
        residuals -= new_effects[block.users.of_row]
        mean = np.bincount(groups.of_row, residuals) / n
        sum_squares = np.bincount(
            groups.of_row, np.square(residuals - mean[groups.of_row])
        )
        max_change = np.fmax.reduce(np.abs(new_effects - old_effects), initial=0.0)
        constant_cols = [np.full(len(n), step), np.full(len(n), max_change)]
        yield [
            years.ids.take(year_indices),
            is_train == 1,
            n,
            mean,
            sum_squares,
            *constant_cols,
        ]


def _year_effects(
    movie_sums: DataFrame, lam: float, *extra_group_cols: str
) -> DataFrame:
    residual_sum = F.sum(col("total") - col("n") * col("effect"))
    return movie_sums.groupBy("movie_year", *extra_group_cols).agg(
        F.sum("n").alias("n"), (residual_sum / (F.sum("n") + lam)).alias("effect")
    )


def _max_refit_change(movie_sums: DataFrame, lam: float) -> float:
    """Return the max change from refitting any movie or year effect. User effects are current."""
    movies = movie_sums.withColumnRenamed("effect", "old").withColumn(
        "effect", _movie_effect(lam)
    )
    years = _year_effects(
        movie_sums.withColumnRenamed("year_effect", "old"), lam, "old"
    )
    refitted = movies.select("effect", "old").union(years.select("effect", "old"))
    return refitted.agg(F.max(F.abs(col("effect") - col("old")))).first()[0] or 0.0


def _build_model(baseline: EffectsModel, *tables: DataFrame) -> EffectsModel:
    effects = {
        key: table.select(key, "n", "effect") for key, table in zip(EFFECT_KEYS, tables)
    }
    return dataclasses.replace(baseline, effects=effects)


def _build_effect_history(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Pivot `tables` to one row per `key`, with the effect from table i in column `<key>_<i>`."""
    stacked = union_by_name(
        *(table.withColumn("step", lit(i)) for i, table in enumerate(tables))
    )
    return stacked.groupBy(key).agg(
        *(
            expr(f"max(if(step = {i}, effect, NULL)) AS {key}_{i}")
            for i in range(len(tables))
        )
    )
