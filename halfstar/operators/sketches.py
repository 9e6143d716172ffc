"""Distinct user counts and heavy hitters from fixed-size sketches, without shuffling every key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
)

from halfstar.operators.breakdowns import SIDES, explode_by_side
from halfstar.operators.facts import attach_catalogue
from halfstar.operators.joins import key_bucket
from halfstar.operators.rows import union_by_name
from halfstar.runtime import materialize, materialize_all

# 2^15 registers per sketch: a relative standard error of about 0.6%.
HLL_PRECISION_BITS = 15

# Every task emits a partial sketch for a large group; spread their merge over this many buckets.
SKETCH_MERGE_BUCKETS = 64


def estimate_distinct_users(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `[scope, label, n, n_users]` per release year, genre and overall, using HyperLogLog."""
    enriched_df = attach_catalogue(ratings, movies, "movie_year", "genre_list")
    merge_aggs = F.sum("n").alias("n"), hll_union_agg("users").alias("users")

    def build_sketches(label: Column) -> DataFrame:
        salt = spark_partition_id() % SKETCH_MERGE_BUCKETS
        salted_groups = (
            enriched_df.withColumn("lane", salt)
            .withColumn("label", label)
            .groupBy("label", "lane")
        )
        user_sketch = hll_sketch_agg("user_id", HLL_PRECISION_BITS).alias("users")
        return (
            salted_groups.agg(count("*").alias("n"), user_sketch)
            .groupBy("label")
            .agg(*merge_aggs)
        )

    years_df, genres_df = materialize_all(
        build_sketches(coalesce("movie_year", lit("none"))),
        build_sketches(explode("genre_list")),
    )
    # Each rating belongs to exactly one year, so the yearly sketches merge into the overall one.
    overall_df = years_df.groupBy(lit("all").alias("label")).agg(*merge_aggs)
    scopes = {"year": years_df, "genre": genres_df, "all": overall_df}
    combined_df = union_by_name(
        *(df.withColumn("scope", lit(name)) for name, df in scopes.items())
    )
    return combined_df.select(
        "scope", "label", "n", hll_sketch_estimate("users").alias("n_users")
    )


def find_heavy_hitters(ratings: DataFrame, min_share: float) -> DataFrame:
    """Return `[side, id, n]` for the users and movies with at least `min_share` of the ratings.

    The first scan counts rows per hash bucket. A heavy key makes its bucket heavy, and each side
    has at most `1 / min_share` heavy buckets, so the second scan counts only the keys in those.
    """
    keys_df = explode_by_side(ratings).withColumn("bucket", key_bucket("id"))
    bucket_counts_df = materialize(keys_df.groupBy("side", "bucket").count())
    n_rows = (bucket_counts_df.agg(F.sum("count")).first()[0] or 0) // len(SIDES)
    is_heavy = col("count") >= n_rows * min_share
    candidates_df = keys_df.join(
        broadcast(bucket_counts_df.filter(is_heavy)), ["side", "bucket"], "left_semi"
    )
    return (
        candidates_df.groupBy("side", "id")
        .count()
        .filter(is_heavy)
        .withColumnRenamed("count", "n")
    )
