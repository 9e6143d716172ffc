"""Seeded, exact-size sampling stratified by label quartile.

Each row gets a uniform value from a hash of its key, and the lowest values in each stratum are
sampled. The sample therefore depends only on the seed and the data, not on row order or
partitioning. No stratum is sorted: its cutoff is found from histograms and compared with each row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    floor,
    get,
    lit,
    md5,
    rint,
    substring,
    try_divide,
)

from halfstar.functions.numbers import clamp
from halfstar.operators.ordering import add_running_totals
from halfstar.operators.quantiles import (
    QUARTILES,
    Histograms,
    ValueRange,
    build_histograms,
    compute_exact_quantiles,
    compute_order_statistics,
)
from halfstar.operators.rows import split_by_condition, repeat_rows
from halfstar.runtime import materialize, repartition_if_small

ROW_KEY = ("user_id", "movie_id", "ts")
SAMPLE_FRACTION = 0.1
DEFAULT_SEED = 1

_HEX_DIGITS_IN_A_DOUBLE = 13
_BINS_PER_STDDEV = 1 << 13
_SEARCH_RADIUS_STDDEVS = 4

# A hash value at distance d from the sample fraction is quantized in steps of d * d / resolution.
_GRID_RESOLUTION = 16.0


@dataclass(frozen=True)
class HashOrder:
    """A deterministic pseudo-random row order, given by the MD5 of `<seed>:<salt>:<a|b|c>`."""

    seed: int = DEFAULT_SEED
    salt: str = "outer"
    row_key: Sequence[str] = ROW_KEY

    @property
    def column(self) -> str:
        """The column in which `materialize_sampling_hashes` stores this order's hash values."""
        return f"_lottery_{self.salt}_{self.seed}"

    def digest(self) -> Column:
        """Return the row's hash as a hexadecimal string."""
        key = concat_ws("|", *(col(name).cast("string") for name in self.row_key))
        return md5(concat(lit(f"{self.seed}:{self.salt}:"), key))

    def integer(self, hex_digits: int) -> Column:
        """Return the leading digits of the hash as an integer."""
        return conv(substring(self.digest(), 1, hex_digits), 16, 10).cast("bigint")

    def number(self) -> Column:
        """Return the leading digits of the hash as a uniform value in [0, 1)."""
        return self.integer(_HEX_DIGITS_IN_A_DOUBLE) / float(
            16**_HEX_DIGITS_IN_A_DOUBLE
        )


@dataclass(frozen=True)
class Strata:
    """Right-closed label intervals, described by their inner boundaries and row counts."""

    inner_breaks: list[float]
    sizes: list[int]

    def stratum(self, label: Column) -> Column:
        """Return the zero-based index of the stratum that contains `label`."""
        return sum(
            ((label > boundary).cast("int") for boundary in self.inner_breaks), lit(0)
        )


def materialize_sampling_hashes(
    df: DataFrame, *hash_orders: HashOrder, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Materialize the rows with their hash values, so that later scans need not recompute them.

    The larger a stratum, the closer its cutoff is to `fraction`, so values farther from it are
    quantized more coarsely and compress well. Quantization never reverses their order, and any
    ties it creates at a cutoff are broken by the full hash.
    """

    def quantize(hash_value: Column) -> Column:
        step = rint(try_divide(lit(_GRID_RESOLUTION), hash_value - fraction))
        return coalesce(_GRID_RESOLUTION / step, lit(0.0)) + fraction

    hash_cols = {
        hash_order.column: quantize(hash_order.number()) for hash_order in hash_orders
    }
    return materialize(repartition_if_small(df).withColumns(hash_cols), compact=True)


def build_label_histogram(df: DataFrame, label: str = "rating") -> Histograms:
    """Build a histogram of the label. Pass it as `counted` to the functions below to save a scan."""
    return build_histograms(_select_label_values(df, label))


def compute_quartile_strata(
    df: DataFrame, label: str = "rating", counted: Histograms | None = None
) -> Strata:
    """Stratify a finite label at its distinct quartiles. A constant label yields one stratum."""
    quartiles = compute_exact_quantiles(
        _select_label_values(df, label), QUARTILES, counted
    ).get(0)
    if quartiles is None:
        return Strata([], [0])
    cumulative_counts = {
        quartiles.quantile(p): quartiles.count_up_to(p) for p in QUARTILES
    }
    inner_breaks = sorted(cumulative_counts)[1:-1]
    offsets = [
        0,
        *(cumulative_counts[boundary] for boundary in inner_breaks),
        quartiles.n,
    ]
    return Strata(
        inner_breaks, [end - start for start, end in zip(offsets, offsets[1:])]
    )


def stratified_sample(
    df: DataFrame,
    hash_order: HashOrder = HashOrder(),
    label: str = "rating",
    fraction: float = SAMPLE_FRACTION,
    counted: Histograms | None = None,
) -> DataFrame:
    """Add `stratum` and `picked`, sampling exactly `ceil(n * fraction)` of a stratum's n rows.

    Rows are sampled in order of hash, then label. Duplicate rows are interchangeable.
    """
    if not 0 < fraction < 1:
        raise ValueError(
            f"the fraction to sample must lie between 0 and 1, not {fraction}"
        )
    has_hashes = hash_order.column in df.columns
    hashed_df = (
        df
        if has_hashes
        else materialize_sampling_hashes(df, hash_order, fraction=fraction)
    )
    strata = compute_quartile_strata(hashed_df, label, counted)
    stratified_df = hashed_df.withColumn("stratum", strata.stratum(col(label)))
    hash_value = col(hash_order.column)

    cutoffs = _find_hash_cutoffs(stratified_df, hash_value, strata, fraction)
    tie_quotas = [
        _stratum_sample_size(size, fraction) - cutoff.below
        for size, cutoff in zip(strata.sizes, cutoffs)
    ]
    cutoff_value = _lookup_by_stratum([cutoff.low for cutoff in cutoffs])
    sampled_df = stratified_df.withColumn("picked", hash_value <= cutoff_value)

    needs_tiebreak = [quota < cutoff.size for quota, cutoff in zip(tie_quotas, cutoffs)]
    if any(needs_tiebreak):
        untied_df, tied_df = split_by_condition(
            sampled_df,
            _lookup_by_stratum(needs_tiebreak) & (hash_value == cutoff_value),
        )
        resolved_df = _break_ties(
            tied_df, [hash_order.digest(), label], _lookup_by_stratum(tie_quotas)
        )
        sampled_df = untied_df.unionByName(resolved_df)
    return sampled_df.drop(hash_order.column)


def _select_label_values(df: DataFrame, label: str) -> DataFrame:
    return df.select(lit(0).alias("group"), col(label).cast("double").alias("value"))


def _stratum_sample_size(size: int, fraction: float) -> int:
    return math.ceil(size * Fraction(str(fraction)))


def _lookup_by_stratum(values: list) -> Column:
    return get(lit(values), "stratum")


def _find_hash_cutoffs(
    stratified_df: DataFrame, hash_value: Column, strata: Strata, fraction: float
) -> list[ValueRange]:
    """For each stratum, find the run of equal hash values in which its sample size is reached.

    With uniform values, that run lies within a few standard deviations of `fraction`, so using fine
    bins only in that range usually finds it in one scan. A cutoff outside it just takes more scans.
    """
    stddevs = [
        math.sqrt(fraction * (1 - fraction) / max(size, 1)) for size in strata.sizes
    ]
    z_score = (col("value") - fraction) / get(lit(stddevs), "group")
    clamped_z_score = clamp(z_score, -_SEARCH_RADIUS_STDDEVS, _SEARCH_RADIUS_STDDEVS)
    hashes_df = stratified_df.select(
        col("stratum").alias("group"), hash_value.alias("value")
    )
    histograms = build_histograms(hashes_df, floor(clamped_z_score * _BINS_PER_STDDEV))
    order_stats = compute_order_statistics(
        hashes_df, lambda size: [_stratum_sample_size(size, fraction) - 1], histograms
    )
    return [
        (
            order_stats[stratum].at[_stratum_sample_size(size, fraction) - 1]
            if size
            else ValueRange(0.0, 0.0, 0, 0)
        )
        for stratum, size in enumerate(strata.sizes)
    ]


def _break_ties(
    tied_df: DataFrame, order_by: Sequence[Column | str], quota: Column
) -> DataFrame:
    """Among the rows tied at each stratum's cutoff, mark the first `quota` as picked."""
    columns = tied_df.drop("picked").columns
    distinct_df = tied_df.groupBy(*columns).agg(count("*").alias("_copies"))
    cumulative_df = add_running_totals(
        distinct_df, ["stratum"], [*order_by, *columns], {"_through": col("_copies")}
    )
    expanded_df = repeat_rows(cumulative_df, "_copies", "_copy")
    is_picked = col("_through") - col("_copy") <= quota
    return materialize(expanded_df.select(*columns, is_picked.alias("picked")))
