"""Rating breakdowns by genre, activity and time. All functions expect valid rating rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
    year,
)

from halfstar.functions.numbers import (
    round_for_ranking,
    power_of_two_floor,
    regularised_effect,
)
from halfstar.functions.times import epoch_to_date, movie_age
from halfstar.operators.effects import (
    DEFAULT_PENALTY,
    compute_group_totals,
    overall_mean,
)
from halfstar.operators.facts import attach_catalogue, prepare_catalogue
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    top_k_per_group,
)
from halfstar.runtime import materialize, shuffle_partitions

SIDES = {"user": "user_id", "movie": "movie_id"}


def explode_by_side(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each row into a user row and a movie row, as `[*passthrough_cols, side, id]`."""
    keys = [col(key).alias(side) for side, key in SIDES.items()]
    return df.select(*passthrough_cols, *keys).unpivot(
        list(passthrough_cols), list(SIDES), "side", "id"
    )


def compute_genre_statistics(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count, exact movie and user counts, mean and standard deviation per genre.

    Movies without a genre are grouped under null. To avoid exploding the ratings by genre, counts
    and moments are pre-aggregated per movie, and each user's genres are collected in a bitmask.
    """
    n, mean = col("n"), col("mean")
    moments = count("*"), count("rating"), avg("rating"), var_pop("rating")
    movie_stats = (
        ratings.groupBy("movie_id")
        .agg(*moments)
        .toDF("movie_id", "rows", "n", "mean", "var")
    )
    movie_genres = attach_catalogue(materialize(movie_stats), movies, "genre_list")
    movie_genres = movie_genres.withColumn("genre", explode_outer("genre_list")).drop(
        "genre_list"
    )
    movie_genres = materialize(movie_genres)
    genres = movie_genres.groupBy("genre").agg(
        (F.sum(n * mean) / F.sum(n)).alias("mean_rating")
    )
    genres = materialize(add_row_numbers(genres, [], ["genre"], "code"))
    movie_genres = materialize(lookup_join(movie_genres, genres, "genre"))

    sum_of_squares = F.sum(n * (col("var") + F.pow(mean - col("mean_rating"), 2)))
    genre_stats = movie_genres.groupBy("code", "genre", "mean_rating").agg(
        F.sum("rows").alias("n"),
        count("*").alias("n_movies"),
        sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("sd_rating"),
    )
    joined = genre_stats.join(_count_users_by_genre(ratings, movie_genres), "code")
    return joined.select(
        "genre", "n", "n_movies", "n_users", "mean_rating", "sd_rating"
    )


def _count_users_by_genre(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Count distinct users per genre as `[code, n_users]`.

    `movie_genres` has one row per rated movie and genre, with the genre's `code`.
    """
    word = expr("shiftright(code, 6) AS word")
    bit = expr("shiftleft(1L, int(code & 63))")
    movie_masks = movie_genres.groupBy("movie_id", word).agg(bit_or(bit), F.max("rows"))
    movie_masks = materialize(movie_masks.toDF("movie_id", "word", "mask", "rows"))
    rating_masks = lookup_join(
        ratings.select("user_id", "movie_id"), movie_masks, "movie_id", counts="rows"
    )
    user_masks = rating_masks.groupBy("user_id", "word").agg(
        bit_or("mask").alias("mask")
    )
    return (
        user_masks.withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter("getbit(mask, bit) = 1")
        .groupBy(expr("shiftleft(word, 6) + bit AS code"))
        .agg(count("user_id").alias("n_users"))
    )


def rank_top_movies_by_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return the top `k` movies per genre by regularised mean, with `raw_rank` by the raw mean."""
    totals = materialize(compute_group_totals(ratings, ["movie_id"]))
    mu, _ = overall_mean(totals)
    total, n = col("total"), col("n")
    scored = totals.join(prepare_catalogue(movies), "movie_id").select(
        explode("genre_list").alias("genre"),
        "movie_id",
        "n",
        _shrunk_mean(total, n, mu, lam).alias("score"),
        round_for_ranking(total / n).alias("plain"),
    )
    ranked = add_row_numbers(scored, ["genre"], [desc("plain"), "movie_id"], "raw_rank")
    top_movies = top_k_per_group(
        ranked, ["genre"], [round_for_ranking(col("score")).desc(), "movie_id"], k
    )
    with_titles = top_movies.join(movies.select("movie_id", "title"), "movie_id")
    return with_titles.select(
        "genre", "rank", "movie_id", "title", "n", "score", "raw_rank"
    )


def compute_activity_distribution(ratings: DataFrame) -> DataFrame:
    """Group users and movies into power-of-two buckets by rating count."""
    key_totals = compute_group_totals(
        explode_by_side(ratings, "rating"), ["side", "id"]
    )
    buckets = key_totals.groupBy(
        "side", power_of_two_floor(col("n")).alias("bucket")
    ).agg(
        count("*").alias("n_keys"),
        F.sum("n").alias("n_ratings"),
        _mean().alias("mean_rating"),
    )
    share = col("n_ratings") / F.sum("n_ratings").over(Window.partitionBy("side"))
    return buckets.select(
        "side", "bucket", "n_keys", "n_ratings", share.alias("share"), "mean_rating"
    )


def compute_monthly_trend(ratings: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute rating count, active and new users, mean and trailing mean per calendar month."""
    with_month = ratings.withColumn("month", trunc(epoch_to_date(col("ts")), "month"))
    user_months = compute_group_totals(
        with_month.filter(col("month").isNotNull()), ["user_id", "month"]
    )
    is_new = col("month") == F.min("month").over(Window.partitionBy("user_id"))
    monthly_totals = (
        user_months.withColumn("is_new", is_new)
        .groupBy("month")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            count("*").alias("n_users"),
            count_if("is_new").alias("n_new_users"),
        )
    )
    # Replicate each month's totals to every month whose trailing window includes it, itself included.
    lagged = monthly_totals.withColumn(
        "lag", explode(lit(list(range(trailing_months))))
    )
    mean_rating = (col("total") / col("n")).alias("mean_rating")
    month_stats = when(
        col("lag") == 0, struct("n", "n_users", "n_new_users", mean_rating)
    )
    return (
        lagged.groupBy(add_months("month", "lag").alias("month"))
        .agg(F.max(month_stats).alias("own"), _mean().alias("trailing_mean"))
        .filter(col("own").isNotNull())
        .select("month", "own.*", "trailing_mean")
    )


def summarize_by_movie_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count, movie count and mean by movie age at rating time (null if unknown)."""
    yearly_totals = materialize(
        ratings.groupBy("movie_id", year(epoch_to_date(col("ts"))).alias("year")).agg(
            count("*").alias("n"),
            F.sum("rating").alias("total"),
            F.min("ts").alias("ts"),
        )
    )
    return (
        attach_catalogue(yearly_totals, movies, "movie_year")
        .groupBy(movie_age(col("ts"), col("movie_year")).alias("age"))
        .agg(
            F.sum("n").alias("n"),
            count_distinct("movie_id").alias("n_movies"),
            _mean().alias("mean_rating"),
        )
    )


def add_score_history(ratings: DataFrame, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Add `n_before` and `score_before`: count and regularised mean of the movie's earlier ratings.

    Most movies use a regular window function. To avoid skew, hot movies with too many rows for one
    task (at most two such movies per shuffle partition) are instead pre-aggregated per second, and
    their running totals are computed in slices.
    """
    totals = materialize(compute_group_totals(ratings, ["movie_id"]))
    mu, n_rows = overall_mean(totals)
    rows_per_task = n_rows / (2 * shuffle_partitions(ratings.sparkSession))
    hot_movies = broadcast(totals.filter(col("n") > rows_per_task).select("movie_id"))

    running_window = Window.partitionBy("movie_id").orderBy("ts")
    same_ts_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    regular_history = ratings.join(hot_movies, "movie_id", "left_anti").withColumns(
        {
            "n_before": count("*").over(running_window)
            - count("*").over(same_ts_window),
            "total_before": F.sum("rating").over(running_window)
            - F.sum("rating").over(same_ts_window),
        }
    )

    hot_ratings = ratings.join(hot_movies, "movie_id", "left_semi")
    running_cols = {"n_through": col("n"), "total_through": col("total")}
    cumulative = add_running_totals(
        compute_group_totals(hot_ratings, ["movie_id", "ts"]),
        ["movie_id"],
        ["ts"],
        running_cols,
    )
    prior_totals = cumulative.select(
        "movie_id",
        "ts",
        (col("n_through") - col("n")).alias("n_before"),
        (col("total_through") - col("total")).alias("total_before"),
    )
    history = regular_history.unionByName(
        lookup_join(hot_ratings, materialize(prior_totals), ["movie_id", "ts"])
    )
    score = _shrunk_mean(col("total_before"), col("n_before"), mu, lam)
    return history.select(*ratings.columns, "n_before", score.alias("score_before"))


def _mean() -> Column:
    return F.sum("total") / F.sum("n")


def _shrunk_mean(total: Column, n: Column, mu: float | None, lam: float) -> Column:
    return lit(mu) + regularised_effect(total, n, mu, lam)
