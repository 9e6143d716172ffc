"""Find the connected components of a graph by contracting bounded-size groups of edges.

Each iteration hash-partitions the edges into groups, replaces each group with stars connecting the
same nodes, and points every node at its grandparent (pointer jumping). Near-duplicate graphs, which
consist of many small clusters and a few dense ones, converge in very few iterations.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod, posexplode, xxhash64

from halfstar.operators.joins import lookup_join
from halfstar.runtime import materialize

LINK_SCHEMA = "node BIGINT, parent BIGINT"
LINKS_PER_GROUP = 1 << 18


def connected_components(
    edges: DataFrame, links_per_group: int = LINKS_PER_GROUP
) -> DataFrame:
    """Return `[node, parent]`, mapping each non-root node to the smallest node in its component."""

    def contract(group: pa.Table) -> pa.Table:
        star_edges = stars(group["node"].to_numpy(), group["parent"].to_numpy())
        return pa.table(list(star_edges), ["node", "parent"])

    edges = materialize(edges.toDF("node", "parent"))
    for iteration in itertools.count():
        # The first iteration spreads a high-degree node's edges across groups. After that, a node
        # has at most one edge per group.
        keys = ["node", lit(iteration)] if iteration else ["node", "parent"]
        group_id = pmod(xxhash64(*keys), lit(edges.count() // links_per_group + 1))
        grouped = edges.withColumn("group", group_id).groupBy("group")
        edges = materialize(grouped.applyInArrow(contract, LINK_SCHEMA))
        if _is_star_forest(edges):
            return edges
        grandparents = materialize(
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        compressed = lookup_join(edges, grandparents, "parent").select(
            "node", coalesce("above", "parent")
        )
        edges = materialize(compressed.toDF("node", "parent"))


def stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute `connected_components` in memory for the edges held by a single task."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    is_child = nodes[parent] != nodes
    return nodes[is_child], nodes[parent[is_child]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    roles = edges.select(posexplode(array("node", "parent")).alias("is_parent", "node"))
    n_roles = F.sum(1 - col("is_parent")) + F.max("is_parent")
    return roles.groupBy("node").agg(n_roles.alias("n")).filter("n > 1").count() == 0
