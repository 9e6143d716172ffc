"""Additive rating model: a global mean plus regularised movie, user and release year effects.

Effects are fitted sequentially in one pass, each on the residuals of the earlier ones:

    effect[group] = sum(label - mu - earlier effects) / (rows in the group + lam)

The penalty `lam` shrinks the effects of small groups towards 0. The mean is not regularised,
predictions are not clamped to the rating scale, and null keys form their own group.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, raise_error, when

from halfstar.functions.numbers import is_finite, rmse, regularised_effect
from halfstar.operators.blocks import lookup_by_user
from halfstar.operators.joins import LookupSpec, lookup_join, lookup_join_all
from halfstar.runtime import materialize

# Effect keys in fitting order, mapped to the names used in reports.
TERM_BY_KEY = {"movie_id": "movie", "user_id": "user", "movie_year": "year"}
EFFECT_KEYS = tuple(TERM_BY_KEY)

# The penalty of the published model, and the RMSE that a final model is expected to stay below.
DEFAULT_PENALTY = 5.0
TARGET_RMSE = 0.86490

ColdStart = Literal["null", "zero"]


def effect_col(key: str) -> Column:
    """Return the effect column that `EffectsModel.attach` adds for `key`."""
    return col(f"{key}_effect")


def support_col(key: str) -> Column:
    """Return the column with the number of training rows used to fit `effect_col(key)`."""
    return col(f"{key}_support")


def validate_penalties(*penalties: float) -> None:
    """Reject negative or NaN penalties. Negative ones could inflate effects or divide by zero."""
    if not all(lam >= 0 for lam in penalties):
        raise ValueError(f"penalties must be 0 or more, not {penalties}")


def validate_cold_start(cold_start: str) -> None:
    """Raise `ValueError` for an unknown cold-start strategy."""
    if cold_start not in ("null", "zero"):
        raise ValueError(f"cold_start must be 'null' or 'zero', not {cold_start!r}")


@dataclass(frozen=True)
class EffectsModel:
    """A model fitted on `n` rows. `effects` maps each key, in fitting order, to `[key, n, effect]`.

    Effect tables grow with key cardinality and are never collected to the driver. A model fitted on
    empty input has no mean and predicts null.
    """

    mu: float | None
    lam: float
    n: int
    effects: dict[str, DataFrame]

    def lookups(self, trained_on: bool = False) -> list[LookupSpec]:
        """Return the lookup specs that add `effect_col` and `support_col` for every key.

        Set `trained_on` when joining to the training data: its hot keys are known from the support
        counts, so hot-key detection is skipped.
        """
        return [
            LookupSpec(
                table.withColumnsRenamed(
                    {"effect": f"{key}_effect", "n": f"{key}_support"}
                ),
                on=key,
                counts=f"{key}_support" if trained_on else None,
            )
            for key, table in self.effects.items()
        ]

    def attach(self, df: DataFrame, trained_on: bool = False) -> DataFrame:
        """Join the effect and support columns to `df`. Unseen keys get nulls."""
        return lookup_join_all(df, self.lookups(trained_on))

    def attach_to(
        self, df: DataFrame, *columns: str, trained_on: bool = False
    ) -> DataFrame:
        """Like `attach`, but select only the keys and `columns`, and shuffle those at most once."""
        projected = df.select(*dict.fromkeys([*self.effects, *columns]))
        return lookup_by_user(projected, self.lookups(trained_on))

    def prediction(self, cold_start: ColdStart = "null") -> Column:
        """Return the mean plus the joined effects.

        An unseen key makes the prediction null, or contributes zero if `cold_start` is "zero".
        """
        validate_cold_start(cold_start)
        terms = [effect_col(key) for key in self.effects]
        if cold_start == "zero":
            terms = [coalesce(term, lit(0.0)) for term in terms]
        return sum(terms, lit(self.mu).cast("double"))

    def predict(self, df: DataFrame, cold_start: ColdStart = "null") -> DataFrame:
        """Add a `prediction` column."""
        prediction = self.prediction(cold_start).alias("prediction")
        return self.attach(df).select(*df.columns, prediction)

    def residuals(
        self, df: DataFrame, label: str = "rating", trained_on: bool = False
    ) -> DataFrame:
        """Add a `residual` column: the label minus the prediction."""
        residual = (col(label) - self.prediction()).alias("residual")
        return self.attach(df, trained_on).select(*df.columns, residual)

    def evaluate(self, df: DataFrame, label: str = "rating") -> DataFrame:
        """Return one row with the `rmse`, row count `n` and null prediction count `n_missing`."""
        scored = self.attach_to(df, label).withColumn("prediction", self.prediction())
        return scored.agg(
            rmse(col(label), col("prediction")).alias("rmse"),
            count("*").alias("n"),
            count_if(col("prediction").isNull()).alias("n_missing"),
        )

    def truncated(self, n_effects: int) -> EffectsModel:
        """Return a copy with the first `n_effects` effects, which never depend on later ones."""
        return dataclasses.replace(
            self, effects=dict(list(self.effects.items())[:n_effects])
        )

    def extended(
        self, train: DataFrame, key: str, label: str = "rating"
    ) -> EffectsModel:
        """Return a copy with an additional effect for `key`, fitted on this model's residuals."""
        if key == "movie_year" and tuple(self.effects) == EFFECT_KEYS[:2]:
            effect_table = materialize(self._year_effects(train, label))
        else:
            with_effects = self.attach_to(train, key, label, trained_on=True)
            residuals = with_effects.withColumn(
                "residual", col(label) - self.prediction()
            )
            effect_table = materialize(
                compute_group_effects(residuals, [key], self.lam)
            )
        return dataclasses.replace(self, effects={**self.effects, key: effect_table})

    def _year_effects(self, train: DataFrame, label: str) -> DataFrame:
        """Like `compute_group_effects` by year, subtracting movie and user effects as separate sums.

        Movie effects are joined to pre-aggregated totals, so only the user and year columns are
        shuffled at row level.
        """
        movie_lookup, user_lookup = self.lookups(trained_on=True)
        totals = materialize(
            compute_group_totals(train, ["movie_id", "movie_year"], label)
        )
        residual_sum = col("total") - col("n") * self.truncated(1).prediction()
        movie_terms = lookup_join(totals, movie_lookup.table, "movie_id")
        movie_terms = movie_terms.select("movie_year", "n", residual_sum.alias("total"))
        user_terms = lookup_by_user(
            train.select("user_id", "movie_year"), [user_lookup]
        )
        terms = movie_terms.union(
            user_terms.select("movie_year", lit(0), -effect_col("user_id"))
        )
        effect = F.sum("total") / (F.sum("n") + self.lam)
        return terms.groupBy("movie_year").agg(
            F.sum("n").alias("n"), effect.alias("effect")
        )


def compute_group_effects(
    residuals: DataFrame, keys: Sequence[str], lam: float = 0.0
) -> DataFrame:
    """Return `[*keys, n, effect]`, where `effect` is `sum(residual) / (n + lam)` per group.

    With `lam` set to 0, this is the mean residual.
    """
    n = count("*")
    effect = F.sum("residual") / (n + lit(float(lam)))
    return residuals.groupBy(*keys).agg(n.alias("n"), effect.alias("effect"))


def compute_group_totals(
    df: DataFrame, keys: Sequence[str], label: str = "rating"
) -> DataFrame:
    """Return `[*keys, n, total]`, the sufficient statistics for a first effect around any mean."""
    return df.groupBy(*keys).agg(count("*").alias("n"), F.sum(label).alias("total"))


def overall_mean(totals: DataFrame) -> tuple[float | None, int]:
    """Return the global mean label and row count from the output of `compute_group_totals`."""
    total, n = totals.agg(F.sum("total"), F.sum("n")).first()
    return (total / n, n) if n else (None, 0)


def require_finite_label(df: DataFrame, label: str) -> DataFrame:
    """Fail the job on a null or non-finite label, which sums would silently skip or propagate."""
    value = col(label).cast("double")
    error = raise_error(
        lit(f"cannot fit on a row whose {label} is missing or infinite")
    )
    return df.withColumn(label, when(is_finite(value), value).otherwise(error))


def fit_effects(
    train: DataFrame,
    keys: Sequence[str] = EFFECT_KEYS,
    lam: float = DEFAULT_PENALTY,
    mu: float | None = None,
    label: str = "rating",
) -> EffectsModel:
    """Fit one effect per key, in order, around `mu` (the mean label by default).

    Each key takes one scan of `train`; the first scan also computes the mean.
    """
    validate_penalties(lam)
    totals = materialize(
        compute_group_totals(require_finite_label(train, label), keys[:1], label)
    )
    mean, n = overall_mean(totals)
    mu = mean if mu is None else mu
    effect = regularised_effect(col("total"), col("n"), mu, lam).alias("effect")
    first_effect = {key: totals.select(key, "n", effect) for key in keys[:1]}
    model = EffectsModel(mu, float(lam), n, first_effect)
    for key in keys[1:]:
        model = model.extended(train, key, label)
    return model
