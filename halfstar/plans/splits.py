"""Jobs that sample and split the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.operators.quality import audit_split
from halfstar.operators.sampling import (
    SAMPLE_FRACTION,
    DEFAULT_SEED,
    HashOrder,
    stratified_sample,
)
from halfstar.operators.splitting import split_with_coverage, union_labelled_splits
from halfstar.plans.inputs import store_splits, get_study_splits, usable_ratings
from halfstar.runtime import resolve_output_dir
from halfstar.sources.store import TableSet


def sample_ratings(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag an exact, seeded 10% sample, stratified by rating quartile."""
    return stratified_sample(usable_ratings(spark, data_dir), HashOrder(seed))


def split_dev_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a stratified 90/10 split in which every holdout user and movie also appears in dev."""
    split = split_with_coverage(usable_ratings(spark, data_dir), HashOrder(seed))
    unsampled = split.unpicked.withColumn("picked", lit(False))
    tables = {
        "dev": unsampled.unionByName(split.returned.withColumn("picked", lit(True))),
        "holdout": split.held_out.withColumn("picked", lit(True)),
    }
    table_set = TableSet(
        spark, f"{resolve_output_dir(spark, out_dir)}/dev_holdout"
    ).replace(tables)
    return union_labelled_splits(**table_set.read_all())


def split_train_test_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Write the ratings with release years as 81% train, 9% test and 10% holdout by default.

    If `out_dir` is `data_dir`, downstream jobs reuse the stored splits instead of recomputing them.
    """
    splits = store_splits(
        spark, data_dir, resolve_output_dir(spark, out_dir), seed, fraction
    )
    return union_labelled_splits(**splits._asdict())


def audit_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each split for size, balance, coverage and leakage of user-movie pairs from train."""
    return audit_split(get_study_splits(spark, data_dir, need_years=False))
