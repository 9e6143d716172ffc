"""K-means segmentation of users by the genre distribution of their ratings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    transform_values,
    try_element_at,
    zeroifnull,
)

from halfstar.operators.facts import prepare_catalogue
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import add_row_numbers
from halfstar.runtime import materialize

MAX_STARTS = 10
VALUES_PER_TASK = 1 << 22


class Segments(NamedTuple):
    """`members` is `[user_id, segment, distance]`, and `centres` is `[segment, genre, weight]`."""

    members: DataFrame
    centres: DataFrame


def segment_users(
    ratings: DataFrame, catalogue: DataFrame, k: int = 8, seed: int = 1
) -> Segments:
    """Cluster users into `k` non-empty segments by their L2-normalised rating counts per genre.

    Returns fewer segments only if there are fewer than `k` distinct vectors. Users with no rated
    genres are excluded.
    """
    movie_genres = prepare_catalogue(catalogue).select(
        "movie_id", explode("genre_list").alias("genre")
    )
    numbered = add_row_numbers(
        movie_genres.select("genre").distinct(), [], ["genre"], "position"
    )
    genre_index = materialize(
        numbered.select("genre", (col("position") - 1).cast("int").alias("axis"))
    )
    movie_features = materialize(
        lookup_join(movie_genres, genre_index, "genre").drop("genre")
    )
    n_features = genre_index.count()
    assignments = _assign_clusters(
        materialize(_build_genre_vectors(ratings, movie_features, n_features)),
        n_features,
        k,
        seed,
    )

    sizes = assignments.groupBy("segment").count()
    centroids = materialize(
        assignments.select("segment", explode("mix").alias("axis", "weight"))
        .groupBy("segment", "axis")
        .agg(F.sum("weight").alias("weight"))
        .join(sizes, "segment")
        .select("segment", "axis", (col("weight") / col("count")).alias("weight"))
    )
    diffs = map_zip_with("mix", "centre", lambda _, a, b: zeroifnull(a) - zeroifnull(b))
    centroid_maps = centroids.groupBy("segment").agg(
        _collect_axis_weights().alias("centre")
    )
    members = lookup_join(assignments, centroid_maps, "segment").select(
        "user_id", "segment", _length(map_values(diffs)).alias("distance")
    )
    return Segments(
        members,
        centroids.join(genre_index, "axis").select("segment", "genre", "weight"),
    )


def _build_genre_vectors(
    ratings: DataFrame, movie_features: DataFrame, n_features: int
) -> DataFrame:
    """Build each user's unit vector, as a sparse map (`mix`) and a Spark ML vector (`features`)."""
    genre_ratings = lookup_join(ratings, movie_features, "movie_id").dropna(
        subset=["axis"]
    )
    # Divide by the maximum count first so that proportional counts yield identical vectors.
    weight = col("count") / F.max("count").over(Window.partitionBy("user_id"))
    users = (
        genre_ratings.groupBy("user_id", "axis")
        .count()
        .withColumn("weight", weight)
        .groupBy("user_id")
        .agg(_collect_axis_weights().alias("mix"))
        .withColumn("length", _length(map_values("mix")))
        .withColumn(
            "mix", transform_values("mix", lambda _, value: value / col("length"))
        )
    )
    return users.select(
        "user_id", "mix", _to_dense_vector(col("mix"), n_features).alias("features")
    )


def _assign_clusters(
    vectors: DataFrame, n_features: int, k: int, seed: int
) -> DataFrame:
    """Add a `segment` column, retrying with a new seed and more init steps if one is empty."""
    if not (n_users := vectors.count()):
        return materialize(vectors.withColumn("segment", lit(0)))
    # K-means caches the vectors at many times their stored size and rereads them every iteration.
    train_df = vectors
    n_tasks = n_users * n_features // VALUES_PER_TASK
    if n_tasks > vectors.rdd.getNumPartitions():
        train_df = vectors.select("user_id", "features").repartition(n_tasks, "user_id")
        train_df = train_df.sortWithinPartitions("user_id")
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(
            k=k, seed=seed + attempt, initSteps=2 + attempt, maxIter=100, tol=5e-3
        )
        model = kmeans.setPredictionCol("segment").fit(train_df)
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            n_non_empty == k
            or n_non_empty == vectors.select("features").distinct().count()
        ):
            return materialize(model.transform(vectors).drop("features"))
    raise RuntimeError(f"k-means left a segment empty in each of {MAX_STARTS} starts")


def _collect_axis_weights() -> Column:
    return map_from_entries(sort_array(collect_list(struct("axis", "weight"))))


def _length(values: Column) -> Column:
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def _to_dense_vector(weights: Column, size: int) -> Column:
    indices = sequence(lit(0), lit(size - 1))
    return array_to_vector(
        transform(indices, lambda i: zeroifnull(try_element_at(weights, i)))
    )
