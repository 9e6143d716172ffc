"""Stratified splits in which every held-out user and movie also appears in the training set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_and,
    bool_and,
    coalesce,
    col,
    expr,
    grouping,
    lit,
    shiftleft,
)

from halfstar.operators.blocks import lookup_by_user
from halfstar.operators.joins import LookupSpec, lookup_join_all
from halfstar.operators.quantiles import Histograms, subtract_histograms
from halfstar.operators.rows import union_by_name, split_by_condition
from halfstar.operators.sampling import (
    ROW_KEY,
    SAMPLE_FRACTION,
    DEFAULT_SEED,
    HashOrder,
    build_label_histogram,
    materialize_sampling_hashes,
    stratified_sample,
)
from halfstar.runtime import fits_broadcast, materialize, materialize_all

COVERED_KEYS = ("movie_id", "user_id")


@dataclass(frozen=True)
class CoveredSplit:
    """Unsampled rows, sampled rows moved back to training for key coverage, and held-out rows."""

    unpicked: DataFrame
    returned: DataFrame
    held_out: DataFrame

    @property
    def kept(self) -> DataFrame:
        """The training set: all rows that are not held out."""
        return self.unpicked.unionByName(self.returned)


class Splits(NamedTuple):
    """The training set, the test set used for tuning, and the holdout for final evaluation."""

    train: DataFrame
    test: DataFrame
    holdout: DataFrame

    @property
    def dev(self) -> DataFrame:
        """The union of the training and test sets."""
        return self.train.unionByName(self.test)


def split_with_coverage(
    df: DataFrame,
    hash_order: HashOrder = HashOrder(),
    keys: Sequence[str] = COVERED_KEYS,
    label: str = "rating",
    fraction: float = SAMPLE_FRACTION,
    label_histogram: Histograms | None = None,
) -> CoveredSplit:
    """Hold out a stratified sample, excluding cold-start rows that a model could not score.

    A sampled row moves back to training if one of its keys occurs in no unsampled row. This is
    checked once, before any row moves, so the held-out share can fall below `fraction`. Pass the
    result of `build_label_histogram` as `label_histogram` if it is already available.
    """
    sampled_df = stratified_sample(
        df, hash_order, label, fraction, label_histogram
    ).drop("stratum")
    unpicked_df, picked_df = (
        part_df.drop("picked")
        for part_df in split_by_condition(sampled_df, col("picked"))
    )

    # Unseen keys are far fewer than seen ones, and only the sampled rows are joined with them.
    flag_cols = [f"_unseen_{key}" for key in keys]
    unseen_dfs = _find_unseen_keys(sampled_df, keys, flag_cols)
    flagged_df = materialize(
        lookup_join_all(picked_df, map(LookupSpec, unseen_dfs, keys)), compact=True
    )
    held_out_df, cold_start_df = split_by_condition(
        flagged_df, coalesce(*flag_cols, lit(False))
    )
    return CoveredSplit(
        unpicked_df, cold_start_df.drop(*flag_cols), held_out_df.drop(*flag_cols)
    )


def _find_unseen_keys(
    sampled_df: DataFrame, keys: Sequence[str], flag_cols: Sequence[str]
) -> list[DataFrame]:
    """For each key, return `[key, flag]` for values found only in sampled rows, using one scan."""
    grouping_flags = [
        (grouping(key) == 0).alias(flag) for key, flag in zip(keys, flag_cols)
    ]
    grouped = sampled_df.groupingSets([[key] for key in keys], *keys)
    all_unseen_df = materialize(
        grouped.agg(bool_and("picked").alias("picked"), *grouping_flags).filter(
            "picked"
        )
    )
    unseen_dfs = [
        all_unseen_df.filter(col(flag)).select(key, flag)
        for key, flag in zip(keys, flag_cols)
    ]
    # Materialize separately so that a small table can be broadcast even if another is too large.
    return unseen_dfs if fits_broadcast(all_unseen_df) else materialize_all(*unseen_dfs)


def split_many_with_coverage(
    df: DataFrame, hash_orders: Sequence[HashOrder], columns: Sequence[str]
) -> DataFrame:
    """Compute `split_with_coverage` for up to 63 hash orders in one table of keys and `columns`.

    `picked` and `held_out` are bitmasks: bit i is the row's status in the split for hash order i.
    """
    keys, picked = COVERED_KEYS, col("picked")
    sampled_df = materialize_sampling_hashes(df, *hash_orders).withColumn(
        "_picks", lit(0).cast("bigint")
    )
    label_histogram = build_label_histogram(sampled_df)
    for i, hash_order in enumerate(hash_orders):
        picked_mask = col("_picks") + shiftleft(picked.cast("bigint"), i)
        sampled_df = stratified_sample(sampled_df, hash_order, counted=label_histogram)
        sampled_df = sampled_df.withColumn("_picks", picked_mask).drop(
            "stratum", "picked"
        )
    sampled_df = sampled_df.select(*keys, *columns, col("_picks").alias("picked"))

    grouping_flags = [(grouping(key) == 0).alias(f"_of_{key}") for key in keys]
    grouped = sampled_df.groupingSets([[key] for key in keys], *keys)
    all_unseen_df = materialize(
        grouped.agg(bit_and(picked).alias("picked"), *grouping_flags).filter(
            picked != 0
        )
    )
    unseen_dfs = [
        all_unseen_df.filter(f"_of_{key}").select(key, picked.alias(f"_new_{key}"))
        for key in keys
    ]
    unpicked_df, picked_df = split_by_condition(sampled_df, picked != 0)
    flagged_df = lookup_by_user(
        picked_df, list(map(LookupSpec, materialize_all(*unseen_dfs), keys))
    )
    cold_start_mask = " | ".join(f"nvl(_new_{key}, 0)" for key in keys)
    flagged_df = flagged_df.select(
        *sampled_df.columns, expr(f"picked & ~({cold_start_mask}) AS held_out")
    )
    return unpicked_df.withColumn("held_out", picked).unionByName(
        materialize(flagged_df, compact=True)
    )


def nested_split(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    row_key: Sequence[str] = ROW_KEY,
    keys: Sequence[str] = COVERED_KEYS,
    label: str = "rating",
    fraction: float = SAMPLE_FRACTION,
) -> Splits:
    """Split off the holdout, then the test set: by default about 81% train, 9% test, 10% holdout."""
    outer_order = HashOrder(seed, "outer", row_key)
    inner_order = HashOrder(seed, "inner", row_key)
    hashed_df = materialize_sampling_hashes(
        df, outer_order, inner_order, fraction=fraction
    )
    label_histogram = build_label_histogram(hashed_df, label)
    outer_split = split_with_coverage(
        hashed_df, outer_order, keys, label, fraction, label_histogram
    )
    # Subtract the small holdout's histogram to avoid rescanning the much larger remainder.
    label_histogram = subtract_histograms(
        label_histogram, build_label_histogram(outer_split.held_out, label)
    )
    inner_split = split_with_coverage(
        outer_split.kept, inner_order, keys, label, fraction, label_histogram
    )
    return Splits(
        inner_split.kept,
        inner_split.held_out,
        outer_split.held_out.drop(inner_order.column),
    )


def union_labelled_splits(**splits: DataFrame) -> DataFrame:
    """Union named splits into one DataFrame, with each name in a `split` column."""
    return union_by_name(
        *(df.withColumn("split", lit(name)) for name, df in splits.items())
    )
