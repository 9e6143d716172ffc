"""Build rating facts from the raw rating log and the movie catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from halfstar.functions.numbers import is_finite
from halfstar.functions.text import genre_list, release_year
from halfstar.functions.times import epoch_to_timestamp
from halfstar.operators.joins import lookup_join


def is_usable() -> Column:
    """Return a predicate for rows with a non-null user, movie and timestamp and a finite rating."""
    not_null = (
        col("user_id").isNotNull() & col("movie_id").isNotNull() & col("ts").isNotNull()
    )
    return not_null & is_finite(col("rating"))


def prepare_catalogue(movies: DataFrame) -> DataFrame:
    """Drop catalogue rows with a null id and derive `movie_year` and `genre_list`."""
    return movies.filter(col("movie_id").isNotNull()).withColumns(
        {"movie_year": release_year("title"), "genre_list": genre_list("genres")}
    )


def attach_catalogue(ratings: DataFrame, movies: DataFrame, *columns: str) -> DataFrame:
    """Add the given `prepare_catalogue` columns, with nulls for a null or unmatched `movie_id`.

    Titles are parsed once per movie, before the join, and are pruned from it unless requested.
    """
    return lookup_join(
        ratings, prepare_catalogue(movies).select("movie_id", *columns), "movie_id"
    )


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `title`, `genres`, `rating_time` and `movie_year` to rating rows."""
    joined = attach_catalogue(ratings, movies, "title", "genres", "movie_year")
    rating_time = epoch_to_timestamp(col("ts")).alias("rating_time")
    return joined.select(*ratings.columns, "title", "genres", rating_time, "movie_year")
