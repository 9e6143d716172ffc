"""Exploratory analysis jobs for ratings by user, movie and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import breakdowns, sketches
from halfstar.operators.components import find_connected_components
from halfstar.plans.inputs import catalogue, usable_ratings


def genre_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating count, distinct movies and users, mean and standard deviation per genre."""
    return breakdowns.compute_genre_statistics(
        usable_ratings(spark, data_dir), catalogue(spark, data_dir)
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` movies per genre by regularised mean, with their rank by raw mean."""
    return breakdowns.rank_top_movies_by_genre(
        usable_ratings(spark, data_dir), catalogue(spark, data_dir), k
    )


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users and movies by rating count to show the skew and how many need regularisation."""
    return breakdowns.compute_activity_distribution(usable_ratings(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating count, active users, new users and mean rating per month."""
    return breakdowns.compute_monthly_trend(usable_ratings(spark, data_dir))


def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by the movie's age at rating time."""
    return breakdowns.summarize_by_movie_age(
        usable_ratings(spark, data_dir), catalogue(spark, data_dir)
    )


def movie_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add to each rating the regularised mean of its movie's earlier ratings."""
    return breakdowns.add_score_history(usable_ratings(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user-movie graph's connected components, across which effects are not comparable."""
    return find_connected_components(usable_ratings(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user counts per release year, per genre and overall."""
    return sketches.estimate_distinct_users(
        usable_ratings(spark, data_dir), catalogue(spark, data_dir)
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find heavy hitters: movies and users with at least `min_share` of all ratings."""
    return sketches.find_heavy_hitters(usable_ratings(spark, data_dir), min_share)
