"""Numeric expressions for validation, binning and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    floor,
    greatest,
    length,
    lit,
    log10,
    rint,
    sqrt,
    try_divide,
    when,
)

RATING_STEP = 0.5
MIN_RATING = 0.5
MAX_RATING = 5.0

# Floating-point sums depend on the order of addition; further decimal places are treated as noise.
SIGNIFICANT_DECIMALS = 9

# Bands needed to cover all doubles at ten orders of magnitude each. Small values share the first.
N_MAGNITUDE_BANDS = 31


def sql_double(value: float | None) -> str:
    """Format a double as a SQL expression without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def is_on_scale(rating: Column) -> Column:
    """Return whether a rating is one of 0.5, 1.0, ..., 5.0."""
    return rating.between(MIN_RATING, MAX_RATING) & (rating % RATING_STEP == 0)


def clamp(value: Column, low: float = MIN_RATING, high: float = MAX_RATING) -> Column:
    """Clamp a value to a range, by default the rating scale. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def bin_center(value: Column, width: float = RATING_STEP) -> Column:
    """Return a value's bin centre. Bins are right-closed and centred on multiples of `width`."""
    position = value / width
    nearest = rint(position)
    return when(position <= nearest - 0.5, nearest - 1).otherwise(nearest) * width + 0.0


def power_of_two_floor(count: Column) -> Column:
    """Round a positive count down to the nearest power of two."""
    return F.pow(lit(2), length(F.bin(count)) - 1).cast("bigint")


def snap_to_zero(effect: Column) -> Column:
    """Set an effect to 0 if it is within floating-point tolerance of 0."""
    return when(F.abs(effect) < 10.0**-SIGNIFICANT_DECIMALS, 0.0).otherwise(effect)


def round_for_ranking(score: Column) -> Column:
    """Round a score for ranking, so that floating-point error cannot break a tie."""
    return F.round(score, SIGNIFICANT_DECIMALS)


def squared_error(label: Column, prediction: Column) -> Column:
    """Return the squared error of a prediction."""
    return F.pow(label - prediction, 2)


def rmse(label: Column, prediction: Column) -> Column:
    """Aggregate function: return the root mean squared error.

    The result is null for empty input and also if any prediction is missing, because a score over
    the remaining rows would be plausible but incorrect.
    """
    error = squared_error(label, prediction)
    return when(F.count(error) == F.count("*"), sqrt(avg(error)))


def retractable_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the mean, where weight 1 adds a value and -1 retracts it.

    A floating-point sum would retain the rounding error of a retracted value, which can dominate
    the result if that value is huge. Decimals cancel exactly, so each magnitude band is summed as
    a decimal.
    """
    band = floor(log10(greatest(F.abs(value), lit(1.0))) / 10)

    def band_contribution(band_idx: int) -> Column:
        scale = 10.0 ** (10 * band_idx)
        total = F.sum(
            when(band == band_idx, value * weight / scale).cast("decimal(28, 18)")
        )
        return coalesce(total.cast("double"), lit(0.0)) / F.sum(weight) * scale

    return sum(map(band_contribution, range(N_MAGNITUDE_BANDS)))


def regularised_effect(
    total: Column, n: Column, mu: Column | float | None, lam: float
) -> Column:
    """Compute a group's deviation from `mu` from its label sum and size, shrunk to 0 by `lam`."""
    return try_divide(total - n * lit(mu).cast("double"), n + lam)
