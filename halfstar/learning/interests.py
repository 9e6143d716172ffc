"""Personalised recommendations based on each user's genre interests.

The model assumes that a user picks a genre according to their interests, and then a movie in
proportion to its popularity (the `draw` column, mainly a count of likes). Every genre that a user
has rated is an interest, shrunk towards zero for users with little history. A movie's score is the
probability of picking it through its best-matching interest, with global popularity approximating
the user's other interests.

Candidates far outnumber ratings, so they are not shuffled: each task receives the ratings of a
group of users and the top of each ranked list, and returns only the recommendations. The few heavy
users who may have rated an entire top list fall back to joins against the full lists.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from halfstar.operators.facts import prepare_catalogue
from halfstar.operators.joins import LookupSpec, lookup_join, lookup_join_all
from halfstar.operators.ordering import top_k_per_group
from halfstar.operators.recommending import (
    HEAD_MARGIN,
    LIKED_RATING,
    select_top_unrated,
    rank_movies,
)
from halfstar.runtime import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Popularity weight of a rating below `LIKED_RATING`; a like has weight 1.
VIEW_WEIGHT = 0.1

# If the top lists have more rows than this in total, fall back to joins for all users.
MOST_HEAD_MOVIES = 1 << 18
# Target size of each group of users, measured as the number of ratings times `k`.
GROUP_LOAD = 1 << 20
GROUPS_PER_TASK = 8


def recommend_by_interest(
    train: DataFrame,
    catalogue: DataFrame,
    k: int = 10,
    prior_ratings: float = 10.0,
) -> DataFrame:
    """Return each user's top `k` unrated catalogue movies as `[user_id, rank, movie_id, score]`.

    Within a genre, the score is proportional to popularity. A user's top `k` movies are therefore
    among the first `k` unrated movies of their genres' lists and the global list, so only those
    candidates are scored.
    """
    vote = when(F.max("rating") >= LIKED_RATING, 1.0).otherwise(VIEW_WEIGHT)
    pairs = materialize(train.groupBy("user_id", "movie_id").agg(vote.alias("vote")))
    movies = materialize(
        pairs.groupBy("movie_id")
        .agg(F.round(F.sum("vote"), 3).alias("draw"))
        .join(prepare_catalogue(catalogue).select("movie_id", "genre_list"), "movie_id")
    )
    movie_genres = movies.select(
        "movie_id", "draw", _explode_genre_lists().alias("genre")
    )
    ranking = rank_movies(movie_genres, col("draw"), ["genre"])
    genre_totals = materialize(
        movie_genres.groupBy("genre").agg(F.sum("draw").alias("list_draw"))
    )

    def recommend_with_joins(user_pairs: DataFrame) -> DataFrame:
        interests = _learn_interests(user_pairs, movies, genre_totals, prior_ratings)
        return _recommend_from_full_lists(ranking, interests, user_pairs, k)

    top_lists = lookup_join(
        ranking.filter(col("position") <= k + HEAD_MARGIN), genre_totals, "genre"
    )
    if not 0 < top_lists.count() <= MOST_HEAD_MOVIES:
        return recommend_with_joins(pairs)
    heavy_users = materialize(
        pairs.groupBy("user_id").count().filter(col("count") > HEAD_MARGIN)
    )
    flagged_pairs = lookup_join(pairs.drop("vote"), heavy_users, "user_id")
    light_pairs = lookup_join_all(
        pairs, [LookupSpec(heavy_users, "user_id"), LookupSpec(movies, "movie_id")]
    )
    light_pairs = light_pairs.filter(isnull("count")).select(
        "user_id", "movie_id", "genre_list"
    )
    recs = _recommend_from_top_lists(
        light_pairs, top_lists, pairs.count(), k, prior_ratings
    )
    if heavy_users.isEmpty():
        return recs
    return recs.union(
        recommend_with_joins(
            materialize(flagged_pairs.dropna(subset="count").drop("count"))
        )
    )


def _recommend_from_top_lists(
    ratings: DataFrame, top_lists: DataFrame, n_pairs: int, k: int, prior_ratings: float
) -> DataFrame:
    """Return recommendations for users who have rated at most `HEAD_MARGIN` movies."""
    sc = ratings.sparkSession.sparkContext
    dtypes = dict(ratings.dtypes)
    top_table = top_lists.toArrow().sort_by(
        [("genre", "ascending"), ("position", "ascending")]
    )
    n_groups = max(sc.defaultParallelism, n_pairs * k // GROUP_LOAD)
    group = pmod(xxhash64("user_id"), lit(n_groups)).cast("int")
    n_tasks = max(sc.defaultParallelism, n_groups // GROUPS_PER_TASK)
    groups = (
        ratings.withColumn("group", group)
        .repartitionById(n_tasks, "group")
        .groupBy("group")
    )
    schema = f"user_id {dtypes['user_id']}, rank INT, movie_id {dtypes['movie_id']}, score DOUBLE"
    return groups.applyInArrow(
        lambda batch: _recommend_batch(batch, top_table, k, prior_ratings), schema
    )


def _recommend_batch(
    ratings: pa.Table, top_lists: pa.Table, k: int, prior_ratings: float
) -> pa.Table:
    """Return the top `k` movies per user. `top_lists` must be sorted, with the global list last."""
    genres = (
        top_lists["genre"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    _, offsets, lengths = np.unique(
        genres.indices, return_index=True, return_counts=True
    )
    movie_ids, top_movie_idx = np.unique(
        top_lists["movie_id"].to_numpy(), return_inverse=True
    )
    popularity = top_lists["draw"].to_numpy()
    genre_totals = top_lists["list_draw"].to_numpy()[offsets]
    users = (
        ratings["user_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    rater_idx = users.indices.to_numpy().astype(np.int64)
    global_idx = len(offsets) - 1

    genre_lists = ratings["genre_list"].combine_chunks()
    n_genres = pc.list_value_length(genre_lists).fill_null(0).to_numpy()
    genre_codes = pc.index_in(genre_lists.flatten(), genres.dictionary).to_numpy()
    keys = np.append(
        rater_idx.repeat(n_genres) * len(offsets) + genre_codes,
        rater_idx * len(offsets) + global_idx,
    )
    unique_keys, key_idx, n_rated = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    user, genre = np.divmod(unique_keys, len(offsets))
    weight = np.bincount(
        key_idx[: len(genre_codes)], 1 / n_genres.repeat(n_genres), len(unique_keys)
    )
    interest = (
        np.floor(weight * 1e6 + 0.5)
        / 1e6
        / (np.bincount(rater_idx)[user] + prior_ratings)
    )
    multiplier = (1 - interest) / genre_totals[global_idx] + interest / genre_totals[
        genre
    ]

    # A list has `k` unrated movies within this depth, so the score there is a top-k lower bound.
    depth = np.minimum(k + n_rated, lengths[genre])
    min_scores = np.zeros(len(users.dictionary))
    np.maximum.at(
        min_scores,
        user,
        multiplier * popularity[offsets[genre] + depth - 1] * (depth == k + n_rated),
    )
    row_idx = np.arange(depth.sum()) + (
        offsets[genre] + depth - np.cumsum(depth)
    ).repeat(depth)
    user = user.repeat(depth)
    score = popularity[row_idx] * multiplier.repeat(depth)
    meets_min = score >= min_scores[user]
    pair_keys = user[meets_min] * len(movie_ids) + top_movie_idx[row_idx[meets_min]]
    score = score[meets_min]

    rated_idx = (
        pc.index_in(ratings["movie_id"], pa.array(movie_ids)).fill_null(-1).to_numpy()
    )
    is_unrated = ~np.isin(
        pair_keys, (rater_idx * len(movie_ids) + rated_idx)[rated_idx >= 0]
    )
    candidates, candidate_idx = np.unique(pair_keys[is_unrated], return_inverse=True)
    (user, movie), max_scores = np.divmod(candidates, len(movie_ids)), np.zeros(
        len(candidates)
    )
    np.maximum.at(max_scores, candidate_idx, score[is_unrated])
    rank = (np.arange(len(user)) - np.searchsorted(user, user) + 1).astype(np.int32)
    top_k_idx = np.lexsort((-max_scores, user))[rank <= k]
    columns = [
        users.dictionary.take(user[top_k_idx]),
        rank[rank <= k],
        movie_ids[movie[top_k_idx]],
        max_scores[top_k_idx],
    ]
    return pa.table(columns, ["user_id", "rank", "movie_id", "score"])


def _recommend_from_full_lists(
    ranking: DataFrame, interests: DataFrame, pairs: DataFrame, k: int
) -> DataFrame:
    """Return recommendations for the users in `interests`, however many movies they have rated."""
    candidates = select_top_unrated(ranking, interests, pairs, k, ["genre"])
    join_condition = [
        col(name).eqNullSafe(col(f"_{name}")) for name in ("user_id", "genre")
    ]
    scored = (
        candidates.join(interests.toDF("_user_id", "_genre", "pull"), join_condition)
        .groupBy("user_id", "movie_id")
        .agg(F.max(col("draw") * col("pull")).alias("score"))
    )
    top_k = top_k_per_group(scored, ["user_id"], [desc("score"), "movie_id"], k)
    return top_k.select("user_id", "rank", "movie_id", "score")


def _explode_genre_lists() -> Column:
    """Explode a movie into one row per genre, plus a null-genre row for the global list."""
    global_genre = lit(None).cast("string")
    return explode(array_append(coalesce("genre_list", array()), global_genre))


def _learn_interests(
    pairs: DataFrame, movies: DataFrame, genre_totals: DataFrame, prior_ratings: float
) -> DataFrame:
    """Return `[user_id, genre, pull]`, where `pull` scales a movie's popularity into its score."""
    global_total = movies.agg(F.sum("draw")).first()[0]
    is_global = col("genre").isNull()

    # Each rating is split evenly across its movie's genres and counts in full for the global list.
    share = when(is_global, 1.0).otherwise(try_divide(lit(1), array_size("genre_list")))
    weights = (
        lookup_join(pairs, movies, "movie_id")
        .withColumn("genre", _explode_genre_lists())
        .groupBy("user_id", "genre")
        .agg(F.round(F.sum(share), 6).alias("weight"))
    )
    smoothed_total = F.max("weight").over(Window.partitionBy("user_id")) + prior_ratings
    interest = when(is_global, 0.0).otherwise(col("weight")) / smoothed_total
    interests = materialize(
        weights.select("user_id", "genre", interest.alias("interest"))
    )
    multiplier = (1 - col("interest")) / global_total + col("interest") / col(
        "list_draw"
    )
    weighted = lookup_join(interests, genre_totals, "genre").withColumn(
        "pull", multiplier
    )
    return materialize(weighted.select("user_id", "genre", "pull"))
