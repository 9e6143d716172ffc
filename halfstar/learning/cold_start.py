"""Cold-start prediction of a movie's mean rating from its title and genres alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    when,
)

from halfstar.functions.text import parse_release_year
from halfstar.learning.ridge import encode, fit_ridge, tagged
from halfstar.operators.effects import DEFAULT_PENALTY
from halfstar.operators.facts import prepare_catalogue
from halfstar.operators.rows import union_by_name, split_by_condition
from halfstar.runtime import map_concurrently, materialize

# Years outside this range come from misparsed titles and are treated as missing.
EARLIEST_YEAR, LATEST_YEAR = 1880, 2050


def build_movie_features(movies: DataFrame) -> DataFrame:
    """Return `[movie_id, tokens]`, with tokens for the genres, title words and release year.

    The year is encoded as one token per decade up to it, so neighbouring decades share weights.
    """
    year = parse_release_year("movie_year")
    is_valid = year.between(EARLIEST_YEAR, LATEST_YEAR)
    decades = when(
        is_valid, tagged("since", sequence(lit(EARLIEST_YEAR), year, lit(10)))
    )
    words = regexp_extract_all(lower("title"), lit(r"\p{L}+"), 0)
    tokens = concat(
        tagged("genre", col("genre_list")),
        tagged("word", words),
        decades.otherwise(lit(["undated"])),
    )
    return prepare_catalogue(movies).select("movie_id", tokens.alias("tokens"))


def cross_predict_means(
    ratings: DataFrame, movies: DataFrame, n_folds: int = 5, penalty: float = 15.0
) -> DataFrame:
    """Compute an out-of-fold prediction of each movie's mean rating, simulating a cold start.

    Returns `[movie_id, fold, n, mean_rating, baseline, prediction]`, where the baseline is the
    unweighted mean over movies in the other folds. Movies with few ratings have noisy means, so
    they get a lower sample weight.
    """
    means = ratings.groupBy("movie_id").agg(
        count("*").alias("n"), avg("rating").alias("label")
    )
    n = coalesce("n", lit(0))
    features_df = materialize(
        build_movie_features(movies)
        .join(means, "movie_id", "left")
        .withColumns({"n": n, "weight": n / (n + DEFAULT_PENALTY)})
        .withColumn("fold", pmod("movie_id", lit(n_folds)).cast("int"))
    )
    encoded_df = encode(features_df)

    def predict_fold(fold: int) -> DataFrame:
        other_folds_df, test_df = split_by_condition(encoded_df, col("fold") == fold)
        train_df = other_folds_df.filter(col("n") > 0)
        model = fit_ridge(train_df, penalty)
        scored_df = (
            model.transform(test_df)
            if model
            else test_df.withColumn("prediction", lit(None))
        )
        return scored_df.select(
            "movie_id",
            "fold",
            "n",
            col("label").alias("mean_rating"),
            lit(train_df.agg(avg("label")).first()[0]).cast("double").alias("baseline"),
            col("prediction").cast("double"),
        )

    return union_by_name(
        *map_concurrently(movies.sparkSession, predict_fold, range(n_folds))
    )
