"""Input datasets shared across jobs.

Splitting accounts for most of the work in most model jobs. Once `split_train_test_holdout` has
written its output next to the input tables, jobs reuse those splits, regardless of their seed and
fraction, until the input tables change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.files import compute_fingerprint
from halfstar.operators.facts import attach_catalogue, is_usable
from halfstar.operators.splitting import Splits, split_with_coverage, nested_split
from halfstar.runtime import literal_table
from halfstar.sources.store import TableSet
from halfstar.sources.tables import locate_table, read_table


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue."""
    return read_table(spark, data_dir, "movies")


def usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings that are valid for modelling."""
    return read_table(spark, data_dir, "ratings").filter(is_usable())


def read_usable_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming ratings that are valid for modelling."""
    return read_table(spark, data_dir, "rating_feed").filter(is_usable())


def ratings_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings joined with each movie's release year."""
    ratings = usable_ratings(spark, data_dir)
    return attach_catalogue(ratings, catalogue(spark, data_dir), "movie_year")


def get_study_splits(
    spark: SparkSession, data_dir: str, need_years: bool = True
) -> Splits:
    """Return the train, test and holdout splits.

    If `need_years` is false, the catalogue join may be skipped.
    """
    read_source = ratings_with_year if need_years else usable_ratings
    return _load_stored_splits(spark, data_dir) or nested_split(
        read_source(spark, data_dir)
    )


def get_dev_and_holdout(
    spark: SparkSession, data_dir: str, need_years: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the dev and holdout sets, the outer split of `get_study_splits`."""
    if stored_splits := _load_stored_splits(spark, data_dir):
        return stored_splits.dev, stored_splits.holdout
    read_source = ratings_with_year if need_years else usable_ratings
    split = split_with_coverage(read_source(spark, data_dir))
    return split.kept, split.held_out


def store_splits(
    spark: SparkSession, data_dir: str, out_dir: str, seed: int, fraction: float
) -> Splits:
    """Recompute the splits, write them with their `options` table, and read them back."""
    fingerprint = _fingerprint_inputs(spark, data_dir)
    splits = nested_split(ratings_with_year(spark, data_dir), seed, fraction=fraction)
    options_df = literal_table(
        spark, [(seed, fraction)], "seed BIGINT, fraction DOUBLE"
    )
    tables = TableSet(spark, f"{out_dir}/splits")
    tables.replace(splits._asdict() | {"options": options_df}, fingerprint)
    return Splits(**tables.read_all(Splits._fields))


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    paths = [locate_table(spark, data_dir, name) for name in ("ratings", "movies")]
    return compute_fingerprint(spark, paths)


def _load_stored_splits(spark: SparkSession, data_dir: str) -> Splits | None:
    tables = TableSet(spark, f"{data_dir}/splits")
    if tables.exists() and tables.tag() == _fingerprint_inputs(spark, data_dir):
        return Splits(**tables.read_all(Splits._fields))
    return None
