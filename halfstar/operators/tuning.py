"""Penalty tuning, model comparison and holdout evaluation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from halfstar.functions.numbers import rmse
from halfstar.operators.effects import (
    EFFECT_KEYS,
    TERM_BY_KEY,
    ColdStart,
    EffectsModel,
    fit_effects,
    require_finite_label,
)
from halfstar.operators.scoring import Fold, score_folds
from halfstar.operators.splitting import Splits, union_labelled_splits
from halfstar.operators.variants import Variant, fit_variants
from halfstar.runtime import literal_table

# Keeps a row with effects for three keys within Spark's 100-field whole-stage codegen limit.
VARIANTS_PER_FIT = 44


def build_lambda_grid(
    start: float = 0.0, stop: float = 10.0, step: float = 0.25
) -> tuple[float, ...]:
    """Return evenly spaced penalties, including both endpoints; 41 values by default."""
    first, last, stride = (Fraction(str(value)) for value in (start, stop, step))
    if stride <= 0 or last < first:
        raise ValueError(f"no grid leads from {start} to {stop} in steps of {step}")
    return tuple(float(first + i * stride) for i in range((last - first) // stride + 1))


# The default grid in the form that jobs accept: (start, stop, step).
DEFAULT_GRID_RANGE = (0.0, 10.0, 0.25)
DEFAULT_GRID = build_lambda_grid(*DEFAULT_GRID_RANGE)


def argmin_score(scores: Iterable[float | None]) -> int | None:
    """Return the index of the lowest score, ignoring None and NaN. Ties go to the first."""
    valid_scores = [
        (s, i) for i, s in enumerate(scores) if s is not None and not math.isnan(s)
    ]
    return min(valid_scores)[1] if valid_scores else None


@dataclass(frozen=True)
class VariantScores:
    """The RMSE of each evaluated variant, and the inputs needed to fit its model.

    `steps` holds the first variant's RMSE with the mean only, then after adding each effect.
    """

    scores: list[float | None]
    steps: list[float | None]
    train: DataFrame
    variants: Sequence[Variant]
    keys: Sequence[str]
    label: str

    def models(self, *indices: int) -> list[EffectsModel]:
        """Fit the effect tables of the variants at `indices` in a single fit."""
        selected_variants = [self.variants[index] for index in indices]
        fitted_variants = fit_variants(
            self.train, selected_variants, self.keys, self.label
        )
        return [
            fitted_variants.model(model_index) for model_index in range(len(indices))
        ]


def evaluate_variants(
    train_df: DataFrame,
    test_df: DataFrame,
    variants: Sequence[Variant],
    keys: Sequence[str] = EFFECT_KEYS,
    label: str = "rating",
    cold_start: ColdStart = "null",
) -> VariantScores:
    """Fit each variant on `train_df` and compute its RMSE on `test_df`."""

    def score_batch(batch: Sequence[Variant]) -> list[float | None]:
        if tuple(keys) != EFFECT_KEYS or any(
            variant.subset != "true" for variant in batch
        ):
            fitted_variants = fit_variants(train_df, batch, keys, label)
            return fitted_variants.scores(
                test_df, label, cold_start, prefixes=range(len(keys))
            )
        validated_df = require_finite_label(train_df, label).select(*keys, label)
        combined_df = union_labelled_splits(
            train=validated_df, test=test_df.select(*keys, label)
        )
        fold = Fold("split = 'train'", "split = 'test'")
        (errors,) = score_folds(
            combined_df, [fold], [variant.penalties for variant in batch], label
        )
        return errors.scores(cold_start)

    scores, step_scores = [], []
    for start in range(0, len(variants), VARIANTS_PER_FIT):
        batch_scores = score_batch(variants[start : start + VARIANTS_PER_FIT])
        scores += batch_scores[: -len(keys)]
        step_scores = step_scores or batch_scores[-len(keys) :]
    return VariantScores(
        scores, step_scores + scores[:1], train_df, variants, keys, label
    )


@dataclass(frozen=True)
class SweepResult:
    """The result of a grid search over ascending penalties. An empty test set has no best one."""

    spark: SparkSession
    grid: Sequence[float]
    trials: VariantScores

    @property
    def best_lam(self) -> float | None:
        """The penalty with the lowest RMSE. Ties go to the smallest penalty."""
        best_index = argmin_score(self.trials.scores)
        return None if best_index is None else self.grid[best_index]

    @property
    def best_rmse(self) -> float | None:
        """The RMSE at `best_lam`."""
        return dict(zip(self.grid, self.trials.scores)).get(self.best_lam)

    def model(self, lam: float) -> EffectsModel:
        """Fit the model for one penalty from the grid."""
        return self.models(lam)[0]

    def models(self, *lambdas: float) -> list[EffectsModel]:
        """Fit the models for several penalties from the grid, sharing the scans of one fit."""
        return self.trials.models(*map(self.grid.index, lambdas))

    def curve(self) -> DataFrame:
        """Return the tuning curve as `[lam, rmse, is_best]`."""
        rows = [
            (lam, s, lam == self.best_lam)
            for lam, s in zip(self.grid, self.trials.scores)
        ]
        return literal_table(
            self.spark, rows, "lam DOUBLE, rmse DOUBLE, is_best BOOLEAN"
        )


def sweep_penalty(
    train_df: DataFrame,
    test_df: DataFrame,
    grid: Iterable[float] = DEFAULT_GRID,
    keys: Sequence[str] = EFFECT_KEYS,
    label: str = "rating",
    cold_start: ColdStart = "null",
) -> SweepResult:
    """Grid-search a single penalty applied to all keys, sharing scans across the candidates."""
    grid = sorted({float(lam) for lam in grid})
    variants = [Variant([lam] * len(keys)) for lam in grid]
    trials = evaluate_variants(train_df, test_df, variants, keys, label, cold_start)
    return SweepResult(train_df.sparkSession, grid, trials)


class ModelScore(NamedTuple):
    """One row of a model comparison. `ratio` is its RMSE divided by the previous step's."""

    step: int
    method: str
    lam: float | None
    rmse: float | None
    ratio: float | None


def build_step_predictions(plain: EffectsModel) -> dict[str, Column]:
    """Return prediction columns for the mean and each added effect, keyed by method name.

    The columns apply to rows that have been joined with the model's effects.
    """
    names = _step_names(plain.effects)
    return {
        name: plain.truncated(n_effects).prediction()
        for n_effects, name in enumerate(names)
    }


def _step_names(keys: Iterable[str]) -> list[str]:
    terms = [TERM_BY_KEY.get(key, key) for key in keys]
    return [
        "_".join(terms[:n_effects]) or "mean" for n_effects in range(len(terms) + 1)
    ]


def compare_steps(
    sweep: SweepResult,
    test_df: DataFrame,
    label: str = "rating",
    plain: EffectsModel | None = None,
) -> list[ModelScore]:
    """Score the mean baseline, each added unregularized effect, and then the regularized model.

    The unregularized models are prefixes of the fit at penalty 0, so a sweep that starts at 0 has
    already scored them. Otherwise, pass that fit as `plain` to score them in one scan of `test_df`.
    """
    if plain is None:
        if 0 not in sweep.grid:
            raise ValueError(
                "a sweep without the penalty 0 has not scored the plain models"
            )
        keys = sweep.trials.keys
        step_scores = sweep.trials.steps
    else:
        rmse_aggs = [
            rmse(col(label), prediction)
            for prediction in build_step_predictions(plain).values()
        ]
        keys = list(plain.effects)
        step_scores = plain.attach_to(test_df, label).agg(*rmse_aggs).first()
    scores = [*step_scores, sweep.best_rmse]
    methods = [*_step_names(keys), "regularized"]
    penalties = [None, *[0.0] * len(keys), sweep.best_lam]
    ratios = [
        score / previous if previous and score is not None else None
        for previous, score in zip([None, *scores], scores)
    ]
    rows = zip(methods, penalties, scores, ratios)
    return [ModelScore(step, *row) for step, row in enumerate(rows, start=1)]


def build_comparison_table(
    spark: SparkSession, scores: Iterable[ModelScore]
) -> DataFrame:
    """Return the model comparison as `[step, method, lam, rmse, ratio]`."""
    schema = "step INT, method STRING, lam DOUBLE, rmse DOUBLE, ratio DOUBLE"
    return literal_table(spark, scores, schema)


@dataclass(frozen=True)
class FinalFit:
    """The penalty sweep, the model refitted on the dev set, and its holdout score.

    `model` and `rmse` are None when there were no rows to tune on.
    """

    sweep: SweepResult
    model: EffectsModel | None = None
    n_holdout: int = 0
    rmse: float | None = None


def fit_final_model(
    splits: Splits,
    tune_on: Literal["test", "holdout"] = "test",
    grid: Iterable[float] = DEFAULT_GRID,
    keys: Sequence[str] = EFFECT_KEYS,
    label: str = "rating",
) -> FinalFit:
    """Tune the penalty, refit on the full dev set and evaluate on the holdout.

    With `tune_on="test"` the holdout is read once, at the end, and the score is unbiased.
    `tune_on="holdout"` is the study's original protocol, kept so that results stay comparable:
    the penalty is tuned on the evaluation rows, which biases the score optimistically, and the
    refit is centred on the mean of the training set only.
    """
    if tune_on == "test":
        sweep = sweep_penalty(splits.train, splits.test, grid, keys, label)
        mu = None
    elif tune_on == "holdout":
        sweep = sweep_penalty(splits.dev, splits.holdout, grid, keys, label)
        mu = splits.train.agg(avg(label)).first()[0]
    else:
        raise ValueError(f"tune_on must be 'test' or 'holdout', not {tune_on!r}")
    if sweep.best_lam is None:
        return FinalFit(sweep)
    model = fit_effects(splits.dev, keys, sweep.best_lam, mu, label)
    metrics = model.evaluate(splits.holdout, label).first()
    return FinalFit(sweep, model, metrics.n, metrics.rmse)
