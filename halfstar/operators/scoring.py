"""Score many additive models with a single shuffle of the ratings by user.

With dozens of penalties, a table of user effects is several times larger than the ratings. Scoring
does not need that table: a task that holds all of a user's rows fits the user's effects and
subtracts them locally. The residuals are aggregated by release year, which is sufficient both to
fit the year effects and to compute the final errors.

Hot users, who have too many rows for one task, are rare. Their effects are precomputed with an
aggregation, and their rows are spread across all tasks.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from halfstar.functions.numbers import sql_double
from halfstar.operators.blocks import UserBlocks, find_hot_users, is_user_in
from halfstar.operators.effects import (
    EFFECT_KEYS,
    ColdStart,
    validate_cold_start,
    validate_penalties,
)
from halfstar.operators.joins import KEY_BUCKETS, lookup_join
from halfstar.runtime import fits_broadcast, materialize, shuffle_partitions

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOT_USER_ROW_THRESHOLD = 50_000
VALUES_PER_TASK = 1 << 23

# A row is either a training row or a scored row with an unseen movie, an unseen user or neither.
FITTED, NEW_MOVIE, NEW_USER, WARM = ROLES = range(4)

_MOMENTS_SCHEMA = (
    "fold INT, role BIGINT, n DOUBLE, means ARRAY<DOUBLE>, squares ARRAY<DOUBLE>"
)


class Fold(NamedTuple):
    """Mutually exclusive SQL predicates that select a fold's training rows and scored rows."""

    fitted: str
    scored: str


class FoldErrors(NamedTuple):
    """The squared errors of a fold's scored rows, grouped by the number of keys seen in training.

    Each group has one sum per set of penalties, followed by three more for the first set: mean
    only, mean + movie effect, and mean + movie and user effects.
    """

    n_fitted: int
    n_models: int
    groups: list[Row]

    def n_scored(self, min_seen_keys: int = 0) -> int:
        """Count the scored rows whose first `min_seen_keys` keys occur in the training rows."""
        return sum(int(group.n) for group in self.groups if group.seen >= min_seen_keys)

    def rmse(self, model_index: int, min_seen_keys: int = 0) -> float | None:
        """Return one model's RMSE on the rows `n_scored` counts. Unseen keys have zero effect."""
        sse = sum(
            group.errors[model_index]
            for group in self.groups
            if group.seen >= min_seen_keys
        )
        n = self.n_scored(min_seen_keys)
        return math.sqrt(sse / n) if n and not math.isnan(sse) else None

    def scores(self, cold_start: ColdStart = "null") -> list[float | None]:
        """Return the RMSE of every model, then of the first model's three truncated forms."""
        validate_cold_start(cold_start)
        required_key_counts = [len(EFFECT_KEYS)] * self.n_models + list(
            range(len(EFFECT_KEYS))
        )
        scorable = [
            cold_start == "zero" or self.n_scored(n) == self.n_scored()
            for n in required_key_counts
        ]
        return [
            self.rmse(model_index) if is_scorable else None
            for model_index, is_scorable in enumerate(scorable)
        ]


def score_folds(
    df: DataFrame,
    folds: Sequence[Fold],
    penalties: Sequence[Sequence[float]],
    label: str = "rating",
) -> list[FoldErrors]:
    """Score the `fit_effects` model on each fold, for each set of movie, user and year penalties.

    All rows of a movie must have the same release year, as they do after a join with the catalogue.
    """
    if not penalties or any(
        len(model_penalties) != len(EFFECT_KEYS) for model_penalties in penalties
    ):
        raise ValueError("every model needs one penalty for each key")
    validate_penalties(*itertools.chain(*penalties))
    lambdas = np.array(penalties, float).T
    fold_ids = range(len(folds))
    train_flags = [
        f"CASE WHEN {fold.fitted} THEN true WHEN {fold.scored} THEN false END AS fitted_{i}"
        for i, fold in enumerate(folds)
    ]
    df = df.selectExpr(*EFFECT_KEYS, f"double(`{label}`) AS label", *train_flags)

    movie_totals_df = materialize(_compute_fold_totals(df, fold_ids, "movie_id"))
    totals = movie_totals_df.selectExpr(
        *(f"sum({name}) AS {name}" for name in movie_totals_df.columns[1:])
    ).first()
    n_rows = totals.n_rows or 0
    train_sizes = [totals[f"n_{i}"] or 0 for i in fold_ids]
    fold_means = [
        totals[f"total_{i}"] / n if n else 0.0 for i, n in enumerate(train_sizes)
    ]

    hot_users = _detect_hot_users(df, n_rows)
    hot_user_effects = _fit_user_effects(
        df, hot_users, movie_totals_df, fold_means, lambdas
    )
    moments_df = _map_by_user(
        df,
        movie_totals_df.drop("n_rows"),
        (n_rows, hot_users),
        lambda batches: _compute_batch_moments(
            batches, fold_means, lambdas, hot_users, hot_user_effects
        ),
        f"movie_year {dict(df.dtypes)['movie_year']}, {_MOMENTS_SCHEMA}",
    )
    groups = sorted(
        _compute_squared_errors(materialize(moments_df), lambdas[2].tolist()).collect()
    )
    # A fold without training rows has no mean, so its errors are undefined.
    nan_errors = [math.nan] * (len(penalties) + len(EFFECT_KEYS))
    make_group = Row("seen", "n", "errors")
    return [
        FoldErrors(
            train_size,
            len(penalties),
            [
                make_group(g.seen, g.n, g.errors if train_size else nan_errors)
                for g in groups
                if g.fold == i
            ],
        )
        for i, train_size in enumerate(train_sizes)
    ]


def _compute_fold_totals(df: DataFrame, fold_ids: range, *keys: str) -> DataFrame:
    """Aggregate by key: `n_rows`, and each fold's training count `n_<i>` and label sum `total_<i>`."""
    agg_exprs = ["count(*) AS n_rows"]
    for i in fold_ids:
        agg_exprs.append(f"count_if(fitted_{i}) AS n_{i}")
        agg_exprs.append(f"sum(if(fitted_{i}, label, 0D)) AS total_{i}")
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _detect_hot_users(df: DataFrame, n_rows: int) -> list:
    """Return the users with too many rows for one task; there are at most `KEY_BUCKETS / 8`."""
    task_row_limit = n_rows / (2 * shuffle_partitions(df.sparkSession))
    threshold = max(
        min(task_row_limit, HOT_USER_ROW_THRESHOLD), 8 * n_rows / KEY_BUCKETS
    )
    return find_hot_users(df, lambda _: threshold)[1]


def _map_by_user(
    df: DataFrame,
    movie_totals_df: DataFrame,
    skew_stats: tuple[int, list],
    map_func: Callable,
    schema: str,
) -> DataFrame:
    """Join the rows with their movie totals and apply `map_func` to batches ordered by user."""
    if not fits_broadcast(movie_totals_df):
        blocks = UserBlocks(df, len(movie_totals_df.columns), skew_stats)
        return blocks.visit(
            lambda block: (batch.columns for batch in map_func(block.joined())),
            schema,
            movie_totals_df,
        )
    n_rows, hot_users = skew_stats
    # Salting by input partition also spreads duplicate rows across tasks.
    salt = when(is_user_in(hot_users), spark_partition_id()).otherwise(0)
    joined_df = lookup_join(df, movie_totals_df, "movie_id").drop("movie_id")
    n_tasks = math.ceil(n_rows * len(joined_df.columns) / VALUES_PER_TASK)
    n_tasks = max(n_tasks, df.sparkSession.sparkContext.defaultParallelism)
    partitioned_df = (
        joined_df.withColumn("salt", salt)
        .repartition(n_tasks, "user_id", "salt")
        .drop("salt")
    )
    return partitioned_df.sortWithinPartitions("user_id").mapInArrow(map_func, schema)


def _fit_user_effects(
    df: DataFrame,
    users: list,
    movie_totals_df: DataFrame,
    fold_means: list[float],
    lambdas: np.ndarray,
) -> np.ndarray:
    """Fit a few users' effects, indexed by fold, model and user; NaN if unseen in a fold."""
    fold_ids = range(len(fold_means))
    user_movie_df = materialize(
        _compute_fold_totals(
            df.filter(is_user_in(users)), fold_ids, "user_id", "movie_id"
        )
    )
    user_movie_df = user_movie_df.toDF(
        "user_id", "movie_id", *(f"own_{name}" for name in user_movie_df.columns[2:])
    )
    fold_structs = ", ".join(
        f"struct({i} AS fold, own_n_{i} AS own_n, n_{i} AS n, "
        f"own_total_{i} - own_n_{i} * {mu} AS own_excess, total_{i} - n_{i} * {mu} AS excess)"
        for i, mu in enumerate(map(sql_double, fold_means))
    )
    effects = np.full((len(fold_means), lambdas.shape[1], len(users)), np.nan)
    if not users:
        return effects
    residual_exprs = ", ".join(
        f"sum(own_excess - own_n * (excess / (n + {sql_double(lam)})))"
        for lam in lambdas[0].tolist()
    )
    unpivoted_df = lookup_join(user_movie_df, movie_totals_df, "movie_id").selectExpr(
        "user_id", f"inline(array({fold_structs}))"
    )
    grouped = unpivoted_df.filter("own_n > 0").groupBy("user_id", "fold")
    user_index = {user: i for i, user in enumerate(users)}
    for user, fold, n, residual_sums in grouped.agg(
        F.sum("own_n"), F.expr(f"array({residual_exprs})")
    ).collect():
        effects[fold, :, user_index[user]] = np.array(residual_sums) / (n + lambdas[1])
    return effects


def _compute_squared_errors(
    moments_df: DataFrame, year_penalties: list[float]
) -> DataFrame:
    """Fit the year effects, subtract them from scored rows and return `[fold, seen, n, errors]`."""

    def train_sum_by_year(expr: str) -> str:
        return (
            f"sum(if(role = {FITTED}, {expr}, 0D)) OVER (PARTITION BY fold, movie_year)"
        )

    sum_exprs = [
        f"{train_sum_by_year(f'n * means[{i}]')} AS sum_{i}"
        for i in range(len(year_penalties))
    ]
    effect_exprs = [
        f"if(year_n > 0, sum_{i} / (year_n + {sql_double(lam)}), 0D)"
        for i, lam in enumerate(year_penalties)
    ]
    error_exprs = ", ".join(
        f"sum(squares[{i}] + n * pow(means[{i}] - {effect}, 2))"
        for i, effect in enumerate(effect_exprs + ["0D"] * len(EFFECT_KEYS))
    )
    n_seen_keys = F.expr(
        f"role - {NEW_MOVIE} + int(role = {WARM} AND year_n > 0)"
    ).alias("seen")
    return (
        moments_df.selectExpr("*", f"{train_sum_by_year('n')} AS year_n", *sum_exprs)
        .filter(col("role") != FITTED)
        .groupBy("fold", n_seen_keys)
        .agg(F.sum("n").alias("n"), F.expr(f"array({error_exprs}) AS errors"))
    )


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
    fold_means: list[float],
    lambdas: np.ndarray,
    hot_users: list,
    hot_user_effects: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield per-year moments of the residuals after movie and user effects.

    The input must be ordered by user. The output is `movie_year` followed by `_MOMENTS_SCHEMA`.
    """
    year_codes, moments_by_fold = {}, {}
    for batch in _rebatch_by_user(batches, hot_users):
        years = batch["movie_year"].dictionary_encode(null_encoding="encode")
        batch_codes = [
            year_codes.setdefault(year, len(year_codes))
            for year in years.dictionary.to_pylist()
        ]
        batch = batch.append_column("code", pa.array(batch_codes).take(years.indices))
        for i, mu in enumerate(fold_means):
            fold_batch = batch.select(
                ["user_id", "code", "label", f"fitted_{i}", f"n_{i}", f"total_{i}"]
            )
            if len(
                fold_batch := fold_batch.filter(fold_batch[f"fitted_{i}"].is_valid())
            ):
                partials = [
                    _compute_residual_moments(
                        fold_batch, mu, lambdas, hot_users, hot_user_effects[i]
                    )
                ]
                partials += [moments_by_fold[i]] if i in moments_by_fold else []
                moments_by_fold[i] = _merge_moments(
                    *(np.concatenate(arrays, axis=-1) for arrays in zip(*partials))
                )

    for i, (group_ids, n, *moments) in moments_by_fold.items():
        year_code, role = np.divmod(group_ids, len(ROLES))
        year = pa.array(list(year_codes), years.dictionary.type).take(year_code)
        columns = [
            year,
            np.full(len(n), i, np.int32),
            role,
            n,
            *(m.T.tolist() for m in moments),
        ]
        yield pa.record_batch(
            columns, ["movie_year", "fold", "role", "n", "means", "squares"]
        )


def _rebatch_by_user(
    batches: Iterator[pa.RecordBatch], hot_users: list
) -> Iterator[pa.RecordBatch]:
    """Realign user-ordered batches on user boundaries, so that only hot users span batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        users = batch["user_id"]
        split_index = (
            len(batch)
            if users[-1].as_py() in hot_users
            else int(_find_user_runs(users)[0][-1])
        )
        pending = [batch.slice(split_index)] if split_index < len(batch) else []
        if split_index:
            yield batch.slice(0, split_index)
    yield from pending


def _find_user_runs(users: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return _find_runs(
        users.dictionary_encode(null_encoding="encode").indices.to_numpy()
    )


def _find_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal codes."""
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    return starts, np.diff(starts, append=len(codes))


def _compute_residual_moments(
    batch: pa.RecordBatch,
    mu: float,
    lambdas: np.ndarray,
    hot_users: list,
    hot_user_effects: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Subtract movie and user effects from one fold's rows, then aggregate by year and role."""
    users, *other_columns = batch.columns
    year_code, label, is_train, movie_n, movie_total = (
        column.to_numpy(zero_copy_only=False) for column in other_columns
    )
    starts, lengths = _find_user_runs(users)
    centered = label - mu
    movie_residuals = centered - (movie_total - movie_n * mu) / (
        np.maximum(movie_n, 1) + lambdas[0][:, None]
    )

    user_n = np.add.reduceat(is_train.astype(np.int64), starts)
    user_effects = np.add.reduceat(
        np.where(is_train, movie_residuals, 0.0), starts, axis=1
    )
    user_effects /= np.where(user_n > 0, user_n, np.nan) + lambdas[1][:, None]
    hot_index = (
        pc.index_in(users.take(starts), pa.array(hot_users, users.type))
        .fill_null(-1)
        .to_numpy()
    )
    user_effects[:, hot_index >= 0] = hot_user_effects[:, hot_index[hot_index >= 0]]
    is_new_user = np.isnan(user_effects[0])
    user_effects[:, is_new_user] = 0.0

    residuals = movie_residuals - np.repeat(user_effects, lengths, axis=1)
    residuals = np.vstack([residuals, centered, movie_residuals[0], residuals[0]])
    role = np.select(
        [is_train, movie_n == 0, is_new_user.repeat(lengths)],
        [FITTED, NEW_MOVIE, NEW_USER],
        WARM,
    )
    return _merge_moments(year_code * len(ROLES) + role, np.ones(len(batch)), residuals)


def _merge_moments(
    group_ids: np.ndarray,
    n: np.ndarray,
    means: np.ndarray,
    squared_deviations: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Merge partial counts, means and sums of squared deviations by group."""
    order = np.argsort(group_ids, kind="stable")
    (starts, lengths), n, means = (
        _find_runs(group_ids[order]),
        n[order],
        means.take(order, axis=1),
    )
    group_sizes = np.add.reduceat(n, starts)
    group_means = np.add.reduceat(n * means, starts, axis=1) / group_sizes
    sum_squares = n * np.square(means - np.repeat(group_means, lengths, axis=1))
    if squared_deviations is not None:
        sum_squares += squared_deviations.take(order, axis=1)
    return (
        group_ids[order[starts]],
        group_sizes,
        group_means,
        np.add.reduceat(sum_squares, starts, axis=1),
    )
