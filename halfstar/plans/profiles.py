"""Jobs that profile the data before any model is fitted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import profiling
from halfstar.operators.facts import enrich_ratings
from halfstar.operators.splitting import union_labelled_splits
from halfstar.plans.inputs import (
    catalogue,
    get_dev_and_holdout,
    ratings_with_year,
    usable_ratings,
)
from halfstar.runtime import map_concurrently
from halfstar.sources.tables import RATING_COLUMNS, read_table

PREVIEW_ORDER = ("user_id", "movie_id", "ts", "rating")


class SplitProfile:
    """Profile the dev and holdout splits, including their movie titles and genres."""

    def __init__(self, dev: DataFrame, holdout: DataFrame, movies: DataFrame):
        def build_parts(df: DataFrame) -> list[DataFrame]:
            return profiling.build_profile_parts(df.select(*RATING_COLUMNS), movies)

        self._spark = movies.sparkSession
        self._sides = map_concurrently(self._spark, build_parts, [dev, holdout])

    def by(self, profile_fn: Callable[..., DataFrame]) -> DataFrame:
        """Apply `profile_fn` to both splits and union the results with a leading `split` column."""
        dev, holdout = map_concurrently(
            self._spark, lambda parts: profile_fn(*parts), self._sides
        )
        return union_labelled_splits(dev=dev, holdout=holdout).select(
            "split", *dev.columns
        )


def first_rows(dev: DataFrame, holdout: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the first six enriched ratings of each split, ordered by user, movie and time."""
    dev_preview, holdout_preview = (
        profiling.preview(df, PREVIEW_ORDER) for df in (dev, holdout)
    )
    labelled = union_labelled_splits(dev=dev_preview, holdout=holdout_preview).select(
        "split", *RATING_COLUMNS
    )
    return enrich_ratings(labelled, movies)


def describe_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema, row counts and distinct counts of dev and holdout."""
    return SplitProfile(*_sides(spark, data_dir)).by(profiling.describe_structure)


def summarize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, quartiles, mean and max of each numeric column in dev and holdout."""
    return SplitProfile(*_sides(spark, data_dir)).by(profiling.summarize_columns)


def preview_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six enriched rows of dev and of holdout for manual inspection."""
    return first_rows(*_sides(spark, data_dir))


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column for the ratings and their titles and genres."""
    ratings = read_table(spark, data_dir, "ratings")
    parts = profiling.build_profile_parts(ratings, catalogue(spark, data_dir))
    return profiling.missing_values(*parts)


def approx_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the full rating log, using approximate quartiles for speed."""
    return profiling.compute_approx_summary(read_table(spark, data_dir, "ratings"))


def ratings_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dev ratings per release year, as input to the year chart."""
    dev, _, movies = _sides(spark, data_dir)
    return profiling.year_counts(dev, movies)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the half-star histogram and mean of dev ratings, as input to the rating chart."""
    dev, _ = get_dev_and_holdout(spark, data_dir, need_years=False)
    return profiling.histogram(dev, "rating")


def attach_year_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a column to each rating with the number of ratings for its release year."""
    counts = profiling.year_counts(
        usable_ratings(spark, data_dir), catalogue(spark, data_dir)
    )
    return profiling.with_group_size(
        ratings_with_year(spark, data_dir), "movie_year", counts
    )


def _sides(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return *get_dev_and_holdout(spark, data_dir, need_years=False), catalogue(
        spark, data_dir
    )
