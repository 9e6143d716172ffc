"""Fit many variants of the additive model with the same number of scans as a single fit.

Variants differ in their penalties, their training subset, or both. They are stored as columns of
shared effect tables, so the training rows are never replicated. The expressions are built as SQL
strings because there are hundreds of them.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from halfstar.functions.numbers import sql_double
from halfstar.operators.blocks import lookup_by_user
from halfstar.operators.effects import (
    EFFECT_KEYS,
    ColdStart,
    EffectsModel,
    validate_cold_start,
    validate_penalties,
    require_finite_label,
)
from halfstar.operators.joins import LookupSpec, lookup_join_all
from halfstar.runtime import materialize

# Functional dependencies (dependent key -> determinant): each movie has one release year.
FIXED_BY = {"movie_year": "movie_id"}


class Variant(NamedTuple):
    """A model configuration: one penalty per key and a SQL predicate for the training rows."""

    penalties: Sequence[float]
    subset: str = "true"


@dataclass(frozen=True)
class FittedVariants:
    """Fitted model variants, addressed by `slot`, their index in `variants`.

    The first key's table stores a row count and a mean-centred label sum per subset. The effect for
    any penalty can be derived from these, which keeps the join with the training rows narrow. Later
    tables store one effect column per variant.
    """

    keys: Sequence[str]
    variants: Sequence[Variant]
    means: dict[str, float | None]
    sizes: dict[str, int]
    tables: Sequence[DataFrame]

    def attach(self, df: DataFrame, trained_on: bool = False) -> DataFrame:
        """Join the columns required by `prediction` and `support`; see `EffectsModel.lookups`."""
        return lookup_join_all(df, self._lookups(trained_on))

    def prediction(self, slot: int) -> Column:
        """Return a variant's prediction column, null for unseen keys. Requires `attach`."""
        mu = self.means[self.variants[slot].subset]
        return expr(f"{sql_double(mu)} + {self._offset(slot)}")

    def scores(
        self,
        df: DataFrame,
        label: str = "rating",
        cold_start: ColdStart = "null",
        prefixes: Sequence[int] = (),
    ) -> list[float | None]:
        """Return each variant's RMSE on `df`; None if `df` is empty or any prediction is null.

        For each size in `prefixes`, append the RMSE of the first variant truncated to that many
        effects.
        """
        validate_cold_start(cold_start)
        residuals = [
            self._residual(slot, cold_start) for slot in range(len(self.variants))
        ]
        truncated = (
            dataclasses.replace(self, tables=self.tables[:size]) for size in prefixes
        )
        residuals += [fitted._residual(0, cold_start) for fitted in truncated]
        # Replace nulls with NaN because sum() skips nulls but propagates NaN.
        sse_exprs = [
            f"sum(coalesce(pow({residual}, 2), double('NaN')))"
            for residual in residuals
        ]
        joined_df = self.attach(self._center(df, label))
        n, *sse_values = joined_df.selectExpr("count(*)", *sse_exprs).first()
        return [
            math.sqrt(sse / n) if n and not math.isnan(sse) else None
            for sse in sse_values
        ]

    def support(self, key: str, slot: int = 0) -> Column:
        """Return the training row count column for a variant's `key` effect. Requires `attach`."""
        return col(self._count(self.keys.index(key), self.variants[slot].subset))

    def model(self, slot: int) -> EffectsModel:
        """Extract one variant as a standalone model whose `lam` is the last key's penalty."""
        penalties, subset = self.variants[slot]
        effects = {
            key: table.select(
                key,
                col(self._count(stage, subset)).alias("n"),
                expr(self._effect(stage, slot)).alias("effect"),
            ).filter(col("n") > 0)
            for stage, (key, table) in enumerate(zip(self.keys, self.tables))
        }
        return EffectsModel(
            self.means[subset], penalties[-1], self.sizes[subset], effects
        )

    def _lookups(self, trained_on: bool) -> list[LookupSpec]:
        largest = max(self.sizes, key=self.sizes.get)
        counts = [
            self._count(i, largest) if trained_on else None
            for i in range(len(self.tables))
        ]
        return list(map(LookupSpec, self.tables, self.keys, counts))

    def _join(
        self, train: DataFrame, lookups: Sequence[LookupSpec], *columns: str
    ) -> DataFrame:
        """Join `lookups` to `train`, pruning it to the join keys and `columns` when possible.

        A subset predicate may reference any column, so nothing is pruned when one is present.
        """
        if list(self.means) != ["true"]:
            return lookup_join_all(train, lookups)
        return lookup_by_user(
            train.select(*(spec.on for spec in lookups), *columns), lookups
        )

    def _excess(self, subset: str) -> str:
        return f"_excess_{list(self.means).index(subset)}"

    def _count(self, stage: int, subset: str) -> str:
        return f"_n_{stage}_{list(self.means).index(subset)}"

    def _effect(self, stage: int, slot: int) -> str:
        if stage:
            return f"_effect_{stage}_{slot}"
        penalties, subset = self.variants[slot]
        excess_col = self._excess(subset)
        return f"try_divide({excess_col}, {self._count(0, subset)} + {sql_double(penalties[0])})"

    def _offset(self, slot: int, cold_start: ColdStart = "null") -> str:
        """Return the SQL expression that sums a variant's effects fitted so far."""
        terms = [self._effect(stage, slot) for stage in range(len(self.tables))]
        if cold_start == "zero":
            terms = [f"coalesce({term}, 0D)" for term in terms]
        return f"({' + '.join(terms) or '0D'})"

    def _center(self, df: DataFrame, label: str) -> DataFrame:
        """Centre the label on the first subset's mean before any join.

        This keeps the mean out of the wide aggregations, so Spark can reuse their generated code.
        """
        return df.withColumn("_centered", col(label) - self._pivot())

    def _pivot(self) -> float:
        return next(iter(self.means.values())) or 0.0

    def _residual(self, slot: int, cold_start: ColdStart = "null") -> str:
        """Return the SQL expression for a variant's residual. Requires `_center` and `attach`."""
        mu = self.means[self.variants[slot].subset]
        centered_mu = sql_double(None if mu is None else mu - self._pivot())
        return f"_centered - {centered_mu} - {self._offset(slot, cold_start)}"

    def _sums_of_rows(self, train: DataFrame, label: str) -> DataFrame:
        """Aggregate row counts per subset and residual sums per variant by the next key."""
        stage = len(self.tables)
        agg_exprs = [
            f"count_if({subset}) AS {self._count(stage, subset)}"
            for subset in self.means
        ]
        for slot, (_, subset) in enumerate(self.variants):
            agg_exprs.append(
                f"sum(if({subset}, {self._residual(slot)}, NULL)) AS _sum_{slot}"
            )
        lookups = self._lookups(trained_on=True)
        joined_df = self._join(
            self._center(train, label), lookups, self.keys[stage], "_centered"
        )
        # Map-side partial aggregation reduces a hot key to one row per task before the shuffle.
        return joined_df.groupBy(self.keys[stage]).agg(*map(expr, agg_exprs))

    def _sums_of_totals(self, train: DataFrame, totals_df: DataFrame) -> DataFrame:
        """Compute `_sums_of_rows` for a key that is functionally dependent on the first key.

        Reusing the first key's totals avoids a join with its table.
        """
        stage = len(self.tables)
        key = self.keys[stage]
        total_exprs = [
            f"{self._count(0, s)} AS {self._count(stage, s)}" for s in self.means
        ]
        row_exprs = [f"0L AS {self._count(stage, s)}" for s in self.means]
        for slot, (_, subset) in enumerate(self.variants):
            first_term = f"{self._count(0, subset)} * {self._effect(0, slot)}"
            later_terms = "".join(
                f" - {self._effect(i, slot)}" for i in range(1, stage)
            )
            total_exprs.append(f"{self._excess(subset)} - {first_term} AS _sum_{slot}")
            row_exprs.append(f"if({subset}, 0D{later_terms}, NULL) AS _sum_{slot}")
        joined_df = self._join(train, self._lookups(trained_on=True)[1:], key)
        terms = totals_df.selectExpr(key, *total_exprs).union(
            joined_df.selectExpr(key, *row_exprs)
        )
        agg_exprs = (expr(f"sum({name}) AS {name}") for name in terms.columns[1:])
        return terms.groupBy(key).agg(*agg_exprs)

    def _extended(self, sums_df: DataFrame) -> FittedVariants:
        """Return a copy with the next key's effects, fitted from each variant's residual sums."""
        stage = len(self.tables)
        effect_exprs = [
            f"try_divide(_sum_{slot}, {self._count(stage, subset)} + {sql_double(lams[stage])}) "
            f"AS {self._effect(stage, slot)}"
            for slot, (lams, subset) in enumerate(self.variants)
        ]
        count_cols = [self._count(stage, subset) for subset in self.means]
        table = materialize(
            sums_df.selectExpr(f"`{self.keys[stage]}`", *count_cols, *effect_exprs)
        )
        return dataclasses.replace(self, tables=[*self.tables, table])


def fit_variants(
    train: DataFrame,
    variants: Sequence[Variant],
    keys: Sequence[str] = EFFECT_KEYS,
    label: str = "rating",
) -> FittedVariants:
    """Fit all variants with one scan of `train` per key.

    Each result matches a separate `fit_effects` call. `train` must satisfy the functional
    dependencies in `FIXED_BY`, which hold after any join with the catalogue.
    """
    if not keys or any(len(variant.penalties) != len(keys) for variant in variants):
        raise ValueError("every variant needs one penalty for each of at least one key")
    validate_penalties(*(lam for variant in variants for lam in variant.penalties))
    subsets = list(dict.fromkeys(variant.subset for variant in variants))

    agg_exprs = []
    for i, subset in enumerate(subsets):
        agg_exprs.append(f"count_if({subset}) AS _n_0_{i}")
        agg_exprs.append(f"sum(if({subset}, `{label}`, NULL)) AS _total_{i}")
    dependent_keys = [key for key in keys if FIXED_BY.get(key) == keys[0]]
    grouped = require_finite_label(train, label).groupBy(keys[0], *dependent_keys)
    totals_df = materialize(grouped.agg(*map(expr, agg_exprs)))
    agg_cols = totals_df.columns[-len(agg_exprs) :]
    overall = totals_df.selectExpr(
        *(f"sum({name}) AS {name}" for name in agg_cols)
    ).first()

    sizes = {}
    means = {}
    select_exprs = [f"`{keys[0]}`", *dependent_keys]
    for i, subset in enumerate(subsets):
        sizes[subset] = overall[f"_n_0_{i}"] or 0
        means[subset] = (
            overall[f"_total_{i}"] / sizes[subset] if sizes[subset] else None
        )
        select_exprs.append(f"_n_0_{i}")
        select_exprs.append(
            f"_total_{i} - _n_0_{i} * {sql_double(means[subset])} AS _excess_{i}"
        )

    totals_df = totals_df.selectExpr(*select_exprs)
    fitted = FittedVariants(
        keys,
        variants,
        means,
        sizes,
        [totals_df.drop(*dependent_keys) if dependent_keys else totals_df],
    )
    for key in keys[1:]:
        if key in dependent_keys:
            fitted = fitted._extended(fitted._sums_of_totals(train, totals_df))
        else:
            fitted = fitted._extended(fitted._sums_of_rows(train, label))
    return fitted
