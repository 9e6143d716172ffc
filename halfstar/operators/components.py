"""Connected components of the bipartite user-movie graph, with one edge per rating.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020): each step draws a new random node order and merges every node into the first node of its
neighbourhood. A step removes a constant fraction of the nodes on average, so the number of steps is
logarithmic even for long paths. It needs only min aggregations and lookup joins, so high-degree
nodes do not cause skew.

Only the latest step's edges stay in scratch storage. The node mappings, which shrink with each
step, are needed to propagate labels back and are deleted once the result is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from halfstar.operators.joins import LookupSpec, lookup_join, lookup_join_all
from halfstar.runtime import (
    iterate_with_scratch_cleanup,
    materialize_with_scratch_cleanup,
    materialize,
    materialize_all,
)


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return `[component, n_users, n_movies, n_ratings]`, keyed by each component's min movie id."""
    return materialize_with_scratch_cleanup(
        ratings.sparkSession, lambda: _compute_components(ratings)
    )


def _compute_components(ratings: DataFrame) -> DataFrame:
    # Eliminate user nodes up front by linking each user's movies to one representative movie.
    movie_node = _hash_node_id(col("movie_id"), 0)
    users, movies = materialize_all(
        ratings.groupBy("user_id").agg(F.min(movie_node).alias("node")),
        ratings.groupBy("movie_id")
        .agg(count("*").alias("n"))
        .withColumn("node", movie_node),
    )
    labels = _label_nodes(
        lookup_join(ratings, users, "user_id").select("node", movie_node.alias("other"))
    )

    user_counts = users.groupBy("node").agg(count("*").alias("n_users"))
    nodes = movies.join(user_counts, "node", "left").join(labels, "node", "left")
    return (
        nodes.groupBy("step", coalesce("label", "node").alias("label"))
        .agg(
            F.min("movie_id").alias("component"),
            F.sum("n_users").alias("n_users"),
            count("*").alias("n_movies"),
            F.sum("n").alias("n_ratings"),
        )
        .drop("step", "label")
    )


def _hash_node_id(node: Column, step: int) -> Column:
    """Hash node ids into a new random order. Hashing a single 64-bit value is collision-free."""
    return xxhash64(node.cast("bigint").bitwiseXOR(lit(step)))


def _label_nodes(edges: DataFrame) -> DataFrame:
    """Return `[node, step, label]` for every non-isolated node in the `[node, other]` edges.

    Two nodes are connected if and only if they have the same `label` and `step`.
    """
    spark, node_mappings = edges.sparkSession, []

    def contract(edges: DataFrame) -> DataFrame:
        return _deduplicate_edges(
            _merged(edges, node_mappings[-1]) if node_mappings else edges
        )

    for step, edges in enumerate(
        iterate_with_scratch_cleanup(spark, contract, edges), start=1
    ):
        if edges.isEmpty():
            break
        min_hash = least(
            _hash_node_id(col("node"), step), _hash_node_id(col("other"), step)
        )
        candidates = edges.select(
            explode(array("node", "other")).alias("node"), min_hash.alias("to")
        )
        node_mappings.append(
            materialize(candidates.groupBy("node").agg(F.min("to").alias("to")))
        )

    labels = edges.select("node", lit(0).alias("step"), col("other").alias("label"))
    for step, node_mapping in reversed(list(enumerate(node_mappings, start=1))):
        labels = materialize(
            lookup_join(
                node_mapping, labels.withColumnRenamed("node", "to"), "to"
            ).select(
                "node",
                coalesce("step", lit(step)).alias("step"),
                coalesce("label", "to").alias("label"),
            )
        )
    return labels


def _merged(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    endpoint_lookups = [
        LookupSpec(node_mapping, "node"),
        LookupSpec(node_mapping.toDF("other", "other_to"), "other"),
    ]
    return (
        lookup_join_all(edges, endpoint_lookups)
        .select("to", "other_to")
        .toDF("node", "other")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return materialize(
        edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )
