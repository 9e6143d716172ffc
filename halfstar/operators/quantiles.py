"""Exact order statistics and quantiles without sorting, and without holding the values in memory.

The first scan builds a histogram. The bin containing a target rank is then split into finer bins,
repeatedly, until it holds one distinct value. Half-star ratings need one scan and timestamps three
or four. Only bin counts are shuffled and collected, and the binning bounds their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    log1p,
    signum,
    when,
)

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

BINS_PER_RANGE = 1 << 13
BINS_PER_LOG_UNIT = 256

# Maps each group to the `low`, `high` and `size` of its non-empty bins, sorted by bin index.
Histograms = dict[int, pd.DataFrame]


class ValueRange(NamedTuple):
    """`size` consecutive sorted values from `low` to `high`, with `below` values before them."""

    low: float
    high: float
    below: int
    size: int


@dataclass(frozen=True)
class OrderStatistics:
    """A group's size `n` and the run of equal values at each requested 0-based rank."""

    n: int
    at: dict[int, ValueRange]

    def quantile(self, p: float) -> float:
        """Return the value at position `(n - 1) * p`, using linear interpolation."""
        position = (self.n - 1) * p
        lower = self.at[math.floor(position)].low
        upper = self.at[math.ceil(position)].low
        weight = position % 1
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    def count_up_to(self, p: float) -> int:
        """Return the number of values less than or equal to `quantile(p)`."""
        value_range = self.at[math.floor((self.n - 1) * p)]
        return value_range.below + value_range.size


def compute_exact_quantiles(
    values: DataFrame,
    probabilities: Sequence[float] = QUARTILES,
    histograms: Histograms | None = None,
) -> dict[int, OrderStatistics]:
    """Compute each group's statistics for the given quantiles; see `compute_order_statistics`."""

    def get_adjacent_ranks(n: int) -> list[int]:
        return [
            round_fn((n - 1) * p)
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    return compute_order_statistics(values, get_adjacent_ranks, histograms)


def compute_order_statistics(
    values: DataFrame,
    get_ranks: Callable[[int], Iterable[int]],
    histograms: Histograms | None = None,
) -> dict[int, OrderStatistics]:
    """Find the values at `ranks(n)` in each of a few groups of `[group INT, value DOUBLE]` rows.

    Values must be finite. If their cells are `counted` already, the first scan is saved.
    """
    stats = {}
    for group, bins in (
        build_histograms(values) if histograms is None else histograms
    ).items():
        n = int(bins["size"].sum())
        stats[group] = OrderStatistics(
            n, {rank: _find_range_at_rank(bins, 0, rank) for rank in get_ranks(n)}
        )

    def find_unresolved_ranges() -> set[tuple[int, ValueRange]]:
        ranges = (
            (group, value_range)
            for group in stats
            for value_range in stats[group].at.values()
        )
        return {(g, r) for g, r in ranges if r.low < r.high}

    while unresolved := sorted(find_unresolved_ranges()):
        refined = build_histograms(*_refine_ranges(values, unresolved))
        for i, (group, value_range) in enumerate(unresolved):
            range_by_rank = stats[group].at
            for rank in [
                rank for rank in range_by_rank if range_by_rank[rank] == value_range
            ]:
                range_by_rank[rank] = _find_range_at_rank(
                    refined[i], value_range.below, rank
                )
    return stats


def build_histograms(values: DataFrame, bin_expr: Column | None = None) -> Histograms:
    """Build a histogram per group from `[group, value]` rows, with logarithmic bins by default.

    `bin_expr` maps a value to its bin and must be non-decreasing. Callers who know roughly where
    the target ranks lie can save scans by using finer bins there.
    """
    if bin_expr is None:
        bin_expr = floor(signum("value") * log1p(F.abs("value")) * BINS_PER_LOG_UNIT)
    bins_df = values.groupBy("group", bin_expr.alias("cell")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )
    sorted_bins = bins_df.toArrow().to_pandas().set_index("cell").sort_index()
    return {int(group): bins for group, bins in sorted_bins.groupby("group")}


def subtract_histograms(total: Histograms, subset: Histograms) -> Histograms:
    """Subtract the bin counts of `subset` from `total`. Both must use the same binning.

    Each bin keeps its original bounds. They still enclose its values, which is all refinement needs.
    """
    remaining = {}
    for group, bins in total.items():
        removed = (
            subset[group]["size"].reindex(bins.index, fill_value=0)
            if group in subset
            else 0
        )
        if (sizes := bins["size"] - removed).any():
            remaining[group] = bins.assign(size=sizes)[sizes > 0]
    return remaining


def _find_range_at_rank(bins: pd.DataFrame, offset: int, rank: int) -> ValueRange:
    """Return the bin containing `rank`, given that `offset` values precede the first bin."""
    sizes = bins["size"].to_numpy()
    cumulative = offset + sizes.cumsum()
    idx = cumulative.searchsorted(rank, side="right")
    low = float(bins["low"].iat[idx])
    high = float(bins["high"].iat[idx])
    return ValueRange(low, high, int(cumulative[idx] - sizes[idx]), int(sizes[idx]))


def _refine_ranges(
    values: DataFrame, ranges: Sequence[tuple[int, ValueRange]]
) -> tuple[DataFrame, Column]:
    """Return the values in `ranges`, regrouped by range index, and an equal-width bin expression."""
    value = col("value")
    range_index = coalesce(
        *(
            when((col("group") == group) & value.between(r.low, r.high), i)
            for i, (group, r) in enumerate(ranges)
        )
    )
    low = get(lit([r.low for _, r in ranges]), "group")
    width = get(lit([r.high - r.low for _, r in ranges]), "group")
    in_range_df = values.select(range_index.alias("group"), "value").where(
        col("group").isNotNull()
    )
    return in_range_df, floor((value - low) / width * BINS_PER_RANGE)
