"""Top-k recommendations of unrated movies, without a cross join of users and movies.

In an additive model the movie order is the same for every user, so movies are ranked once. A user's
recommendations are the first k positions in that ranking that they have not rated. These are found
using bitmaps of the rated positions, which is linear in the number of ratings and exact however
many movies a user has rated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)

from halfstar.functions.numbers import round_for_ranking
from halfstar.operators.effects import EffectsModel, compute_group_effects
from halfstar.operators.facts import attach_catalogue, prepare_catalogue
from halfstar.operators.joins import lookup_join, semi_join, anti_join
from halfstar.operators.ordering import add_row_numbers, top_k_per_group
from halfstar.runtime import materialize

LIKED_RATING = 4.0
WORD_BITS = 64

# Users who have rated at most this many top-ranked movies only need the head of the ranking.
HEAD_MARGIN = 300


def rank_movies(
    scored: DataFrame, score: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each movie's 1-based `position` in its group, by descending score, then ascending id."""
    with_sort_key = scored.withColumn("_order", round_for_ranking(score))
    ranked = add_row_numbers(
        with_sort_key, group_by, [desc("_order"), "movie_id"], "position"
    )
    return materialize(ranked.drop("_order"))


def select_top_unrated(
    ranking: DataFrame,
    users: DataFrame,
    rated: DataFrame,
    k: int,
    group_by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` unrated movies for each user and ranking group.

    `ranking` comes from `rank_movies`, `users` is `[user_id, *group_by]`, and `rated` holds those
    users' `[user_id, movie_id]`. The result has `user_id`, the `users` columns named in `carry`,
    `rank` and the ranking's columns.
    """
    user_key = ["user_id", *group_by]
    users, rated = users.select(*user_key, *carry), rated.select("user_id", "movie_id")

    def find_unrated_positions(
        ranked: DataFrame, users: DataFrame, rated: DataFrame
    ) -> DataFrame:
        joined = lookup_join(
            rated, ranked.select(*group_by, "movie_id", "position"), "movie_id"
        )
        rated_positions = joined.dropna(subset=["position"])
        rated_positions = (
            semi_join(rated_positions, users) if group_by else rated_positions
        )
        return materialize(_first_free_positions(users, rated_positions, user_key, k))

    def lookup_movies(positions: DataFrame, ranked: DataFrame) -> DataFrame:
        # Positions past the end of a short ranking also count as unrated, but match no movie.
        return (
            lookup_join(positions, ranked, [*group_by, "position"])
            .dropna(subset=["movie_id"])
            .drop("position")
        )

    # Nearly all users get their top k from the head of the ranking, which is cheap to join.
    in_head = col("position") <= k + HEAD_MARGIN
    head = materialize(ranking.filter(in_head))
    positions = find_unrated_positions(head, users, rated)
    if positions.filter(~in_head).isEmpty():
        return lookup_movies(positions, head)
    heavy_users = materialize(
        positions.filter(~in_head).select(users.columns).distinct()
    )
    fallback_positions = find_unrated_positions(
        ranking, heavy_users, materialize(semi_join(rated, heavy_users))
    )
    return lookup_movies(positions, head).unionByName(
        lookup_movies(fallback_positions.filter(~in_head), ranking)
    )


def _first_free_positions(
    users: DataFrame, rated_positions: DataFrame, user_key: Sequence[str], k: int
) -> DataFrame:
    """Return `users` with `rank` and `position` for their `k` smallest unrated positions, from 1."""
    offset = col("position") - 1
    one = lit(1).cast("bigint")
    word_index = floor(offset / WORD_BITS)
    bit_mask = call_function("shiftleft", one, (offset % WORD_BITS).cast("int"))
    # A user's first all-zero bitmap words are at the start or follow a word with a bit set.
    # A full sentinel word at index -1, plus zero padding after every word, covers both cases.
    sentinels = users.select(*user_key, lit(-1).alias("word"), lit(-1).alias("taken"))
    masks = rated_positions.select(
        *user_key, word_index.alias("word"), bit_mask.alias("taken")
    ).unionByName(sentinels)
    bitmap_words = (
        masks.withColumn(
            "ahead", explode(lit(list(range(math.ceil(k / WORD_BITS) + 1))))
        )
        .groupBy(*user_key, (col("word") + col("ahead")).alias("word"))
        .agg(bit_or(when(col("ahead") == 0, col("taken")).otherwise(0)).alias("taken"))
        .withColumn("free", bitwise_not("taken"))
    )
    candidate_words = top_k_per_group(
        bitmap_words.filter(col("free") != 0), user_key, ["word"], k
    )
    n_free = bit_count("free")
    n_free_before = (
        F.sum(n_free).over(Window.partitionBy(*user_key).orderBy("word")) - n_free
    )
    selected_words = candidate_words.withColumn("before", n_free_before).filter(
        col("before") < k
    )
    if len(users.columns) > len(user_key):
        selected_words = selected_words.join(users, list(user_key))

    last_bit = (
        least(k - col("before") + bit_count("taken"), lit(WORD_BITS)).cast("int") - 1
    )
    # Shifting a bit into the sign position discards higher bits; the result is negative if it is set.
    shifted_bits = call_function("shiftleft", "free", WORD_BITS - 1 - col("bit"))
    return (
        selected_words.withColumn("bit", explode(sequence(lit(0), last_bit)))
        .withColumn("rank", (col("before") + bit_count(shifted_bits)).cast("int"))
        .filter((shifted_bits < 0) & (col("rank") <= k))
        .withColumn("position", col("word") * WORD_BITS + col("bit") + 1)
        .select(*users.columns, "rank", "position")
    )


def compute_movie_scores(model: EffectsModel, movies: DataFrame) -> DataFrame:
    """Return rating count `n` and `appeal` (movie plus year effect) for modelled catalogue movies."""
    movie_effects = model.effects["movie_id"].join(
        prepare_catalogue(movies), "movie_id"
    )
    year_effects = model.effects["movie_year"].select(
        "movie_year", col("effect").alias("year_effect")
    )
    score = col("effect") + coalesce("year_effect", lit(0.0))
    return materialize(
        lookup_join(movie_effects, year_effects, "movie_year").select(
            "movie_id", "genre_list", "n", score.alias("appeal")
        )
    )


def recommend_top_unrated(
    model: EffectsModel, rated: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return `[user_id, rank, movie_id, prediction]` for each user's top `k` unrated movies."""
    ranking = rank_movies(
        compute_movie_scores(model, movies).select("movie_id", "appeal"), col("appeal")
    )
    recommendations = select_top_unrated(
        ranking, model.effects["user_id"], rated, k, carry=["effect"]
    )
    prediction = lit(model.mu) + col("appeal") + col("effect")
    return recommendations.select(
        "user_id", "rank", "movie_id", prediction.alias("prediction")
    )


def find_favourite_genres(
    model: EffectsModel, rated: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return `[user_id, genre]` for each user's genre with the highest regularised mean residual."""
    residuals = attach_catalogue(
        model.residuals(rated, trained_on=True), movies, "genre_list"
    )
    by_genre = residuals.withColumn("genre", explode("genre_list"))
    genre_effects = compute_group_effects(by_genre, ["user_id", "genre"], model.lam)
    order_by = [round_for_ranking(col("effect")).desc(), "genre"]
    return top_k_per_group(genre_effects, ["user_id"], order_by, 1).select(
        "user_id", "genre"
    )


def recommend_in_favourite_genre(
    model: EffectsModel, rated: DataFrame, movies: DataFrame, k: int = 5
) -> DataFrame:
    """Return `[user_id, genre, rank, movie_id]`: each user's top `k` unrated in their top genre."""
    by_genre = compute_movie_scores(model, movies).select(
        explode("genre_list").alias("genre"), "movie_id", "appeal"
    )
    ranking = rank_movies(by_genre, col("appeal"), ["genre"])
    user_genres = materialize(find_favourite_genres(model, rated, movies))
    recommendations = select_top_unrated(ranking, user_genres, rated, k, ["genre"])
    return recommendations.select("user_id", "genre", "rank", "movie_id")


def get_liked_movies(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the `[user_id, movie_id]` pairs rated highly in `test` and absent from `train`."""
    liked = (
        test.filter(col("rating") >= LIKED_RATING)
        .select("user_id", "movie_id")
        .distinct()
    )
    return materialize(anti_join(liked, train))


def compute_ranking_metrics(
    recommended: DataFrame, liked: DataFrame, k: int = 10
) -> DataFrame:
    """Return one row with the user and hit counts and mean per-user precision@k and recall@k."""
    hits = recommended.select("user_id", "movie_id", lit(True).alias("hit"))
    per_user = (
        liked.join(hits, ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(count("hit").alias("hits"), count("*").alias("liked"))
    )
    return per_user.agg(
        count("*").alias("n_users"),
        coalesce(F.sum("hits"), lit(0)).alias("n_hits"),
        avg(col("hits") / k).alias(f"precision_at_{k}"),
        avg(col("hits") / col("liked")).alias(f"recall_at_{k}"),
    )
