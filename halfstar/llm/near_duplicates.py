"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Two texts share an edge if their weighted Jaccard similarity is at least the threshold, and a
cluster is a connected component of the resulting graph.

1. Identical texts collapse into one node, so exact duplicates add no work and do not affect weights.
2. Each node's consistent weighted samples are split into LSH bands. Nodes that match in a band share
   a bucket, whose smallest node is its pivot. All buckets with the same pivot form a candidate group.
3. A candidate group is split into slices of bounded size. Each task receives the pivot and one
   slice, computes exact similarities, and returns only a spanning forest of the edges.
4. If a group has several slices, the nodes outside its largest cluster are also compared with all
   other slices. No edge between candidates is lost, yet the cost of a very large group of near
   duplicates is roughly linear in its size rather than quadratic.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.arrays import split_batches_by_rows, to_list_array, ranges, mix64
from halfstar.llm.bloom import bloom_might_contain
from halfstar.llm.columns import packed, row_key, text_digest, unpack_row, sanitise_text
from halfstar.llm.components import LINK_SCHEMA, connected_components, stars
from halfstar.llm.shingles import (
    VECTOR_COLUMNS,
    WeightedSampler,
    iter_vectors,
    compute_tfidf_vectors,
)
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import top_k_per_group
from halfstar.runtime import materialize, shuffle_partitions

# A text's load is its shingle count plus this overhead, which also bounds the texts per task.
TEXT_LOAD = 512
MOST_HALVINGS = 4
SHARED_PER_PRODUCT = 4096
VECTORS_PER_BATCH = 1024


class TextDedupSettings(NamedTuple):
    """Similarity and LSH search settings for near-duplicate detection.

    A pair with similarity `s` is missed with probability `(1 - s ** band_size) ** n_bands`: with
    these defaults, 7e-5 at 0.8 and 5e-10 at 0.9. `slice_load` only bounds task size. A shingle is
    down-weighted as boilerplate once the fraction of texts containing it exceeds `common_share`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_size: int = 5
    slice_load: int = 1 << 17
    seed: int = 1
    common_share: float = 0.01


def cluster_near_duplicates(
    docs: DataFrame, settings: TextDedupSettings = TextDedupSettings()
) -> DataFrame:
    """Return `[doc_id, class_id, class_size, is_duplicate]` for every row of `docs`.

    `class_id` is the smallest id in the cluster (null only if all ids are null), and `is_duplicate`
    flags the other documents. Null and empty texts form one cluster; other texts without words
    match only their exact duplicates. Duplicate input rows produce duplicate output rows. If
    different texts tie for the smallest id, one is chosen as the representative. Empty input
    returns no rows, and extra columns are ignored.
    """
    rows, clusters = _assign_clusters(docs, settings)
    return lookup_join(rows, clusters, "digest", counts="n_rows").select(
        "doc_id",
        "class_id",
        "class_size",
        (row_key(col("digest")) != col("key")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: TextDedupSettings = TextDedupSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, choosing a row with the smallest id."""
    clusters = _assign_clusters(docs, settings)[1]
    rows = packed(docs, digest=text_digest())
    # Most rows are in singleton clusters and pass through without a shuffle.
    maybe_duplicate = bloom_might_contain(clusters.where("class_size > 1"), "digest")
    candidates = rows.where(maybe_duplicate).select(
        "row", row_key(col("digest"), "row.doc_id").alias("key")
    )
    representatives = candidates.dropDuplicates(["key"]).join(
        clusters.where("leads"), "key", "left_semi"
    )
    return unpack_row(rows.where(~maybe_duplicate)).union(unpack_row(representatives))


def _assign_clusters(
    docs: DataFrame, settings: TextDedupSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest, and each digest's cluster with the `key` of its representative."""
    docs = docs.select("doc_id", text_digest().alias("digest"), "text")
    rows = materialize(
        docs.select("doc_id", "digest", octet_length("text").alias("bytes"))
    )
    nodes = rows.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_rows"),
        F.max("bytes").alias("bytes"),
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    forest = _link(
        nodes, materialize(_build_tfidf_vectors(docs, nodes, settings)), settings
    )
    texts = _with_root(nodes.select("node", "digest", "doc_id", "n_rows"), forest)
    key = row_key(col("digest")).alias("key")
    representatives = texts.groupBy("root").agg(
        F.min("doc_id").alias("class_id"),
        F.min(struct(isnull("doc_id"), "doc_id", key))["key"].alias("key"),
        F.sum("n_rows").alias("class_size"),
        count("*").alias("n_texts"),
    )
    clusters = lookup_join(
        texts, materialize(representatives), "root", counts="n_texts"
    )
    is_representative = (row_key(col("digest")) == col("key")).alias("leads")
    clusters = clusters.select(
        "digest", "n_rows", "class_id", "class_size", "key", is_representative
    )
    return rows.select("doc_id", "digest"), materialize(clusters)


def _build_tfidf_vectors(
    docs: DataFrame, nodes: DataFrame, settings: TextDedupSettings
) -> DataFrame:
    """Vectorise the distinct texts. Only texts that may have exact duplicates are deduplicated."""
    n_texts, n_bytes = nodes.agg(count("*"), F.sum("bytes")).first()
    texts = docs.select("digest", sanitise_text().alias("text"))
    maybe_duplicate = bloom_might_contain(nodes.where("n_rows > 1"), "digest")
    # With `dropDuplicates`, Spark would not reuse one shuffle for both passes over the blocks.
    deduplicated = top_k_per_group(
        texts.where(maybe_duplicate), ["digest"], ["digest"], 1
    ).drop("rank")
    texts = texts.where(~maybe_duplicate).union(deduplicated)
    shingle_size = settings.shingle_words
    threshold = settings.threshold
    return compute_tfidf_vectors(
        texts, shingle_size, n_texts, n_bytes or 0, threshold, settings.common_share
    )


def _compute_lsh_bands(vectors: DataFrame, settings: TextDedupSettings) -> DataFrame:
    """Return `[digest, load, bands]` with each vector's task load and LSH band keys."""
    n_bands = settings.n_bands
    n_samples = settings.n_bands * settings.band_size
    sampler = WeightedSampler(n_samples, settings.seed)
    position_salts = mix64(np.arange(n_samples))

    def compute_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, VECTORS_PER_BATCH):
            batch_vectors = list(iter_vectors(batch))
            sizes = np.array([counts.sum() for _, counts, _ in batch_vectors], np.int64)
            samples = np.array(
                [
                    sampler.sample(shingles, counts * idf)
                    for shingles, counts, idf in batch_vectors
                ]
            )
            hashes = mix64(samples.view(np.uint64) ^ position_salts).reshape(
                -1, settings.band_size
            )
            bands = to_list_array(
                hashes.sum(axis=1).view(np.int64), np.full(len(batch), n_bands)
            )
            columns = [batch["digest"], sizes + TEXT_LOAD, bands]
            yield pa.record_batch(columns, ["digest", "load", "bands"])

    return vectors.mapInArrow(
        compute_band_keys, "digest BINARY, load LONG, bands ARRAY<LONG>"
    )


def _link(
    nodes: DataFrame, vectors: DataFrame, settings: TextDedupSettings
) -> DataFrame:
    """Return the connected components of all verified edges as `[node, parent]`."""
    band_keys = materialize(
        _compute_lsh_bands(vectors, settings).join(
            nodes.select("digest", "node"), "digest"
        )
    )
    entries = band_keys.select("node", "load", explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    members = lookup_join(
        entries, materialize(buckets.where("n > 1")), "band", counts="n"
    )
    members = materialize(members.select("pivot", "node", "load").dropna().distinct())

    def verify_slices(sliced: DataFrame) -> DataFrame:
        tiles = _tiles(sliced).join(band_keys.select("node", "digest"), "node")
        return _verify(
            tiles.join(vectors.select("digest", *VECTOR_COLUMNS), "digest"),
            settings.threshold,
        )

    is_pivot = col("node") == col("pivot")
    sliced = _slice(
        members, is_pivot, _balance_slice_load(members, settings.slice_load)
    )
    forest = connected_components(verify_slices(sliced))

    split_groups = sliced.where("n_inside > 1 AND NOT outside").select(members.columns)
    split_groups = materialize(_with_root(split_groups, forest))
    if split_groups.isEmpty():
        return forest
    cluster_loads = (
        split_groups.groupBy("pivot", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("pivot")
    )
    largest = F.max(struct("load", "root"))["root"].alias("largest")
    largest = materialize(cluster_loads.agg(largest, F.sum("load").alias("n")))
    split_groups = lookup_join(split_groups, largest, "pivot", counts="n")
    sliced = _slice(split_groups, col("root") != col("largest"), settings.slice_load)
    return connected_components(forest.union(verify_slices(sliced)))


def _with_root(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    joined = nodes.join(forest, "node", "left")
    return joined.withColumn("root", coalesce("parent", "node")).drop("parent")


def _balance_slice_load(members: DataFrame, slice_load: int) -> int:
    """Halve `slice_load`, aiming for two slices per task, to spread a skewed group over all tasks.

    When comparing against a pivot, extra slices replicate only the pivot. Slices that are compared
    with each other must stay large.
    """
    total_load = members.agg(F.sum("load")).first()[0] or 0
    load_per_task = total_load / shuffle_partitions(members.sparkSession)
    loads = [max(slice_load >> n, 1) for n in range(MOST_HALVINGS + 1)]
    return next((load for load in loads if 2 * load <= load_per_task), loads[-1])


def _slice(members: DataFrame, is_outside: Column, slice_load: int) -> DataFrame:
    """Add the number of slices needed for the outside and inside members of each candidate group."""

    def count_slices(condition: Column) -> Column:
        load = F.sum(when(condition, col("load")).otherwise(0))
        return least(ceil(load / slice_load), count_if(condition))

    members = members.select("pivot", "node", "load", is_outside.alias("outside"))
    slice_counts = members.groupBy("pivot").agg(
        count_slices(col("outside")).alias("n_outside"),
        count_slices(~col("outside")).alias("n_inside"),
        count("*").alias("n"),
    )
    return lookup_join(members, materialize(slice_counts), "pivot", counts="n")


def _tiles(sliced: DataFrame) -> DataFrame:
    """Return `[node, tile]`, where a tile pairs an outside slice with any other slice."""
    is_outside = col("outside")
    n_outside = col("n_outside")
    n_inside = col("n_inside")
    node_hash = xxhash64("node")
    own_slice = when(is_outside, pmod(node_hash, n_outside)).otherwise(
        n_outside + pmod(node_hash, n_inside)
    )
    n_other_slices = n_outside + when(is_outside, n_inside).otherwise(0)
    other_slice = explode(sequence(lit(0), n_other_slices - 1))
    slice_pairs = sliced.where(n_outside > 0).select(
        "pivot", "node", own_slice.alias("own"), other_slice.alias("other")
    )
    tile = xxhash64("pivot", least("own", "other"), greatest("own", "other"))
    return slice_pairs.where("own != other").select("node", tile.alias("tile"))


def _verify(tiles: DataFrame, threshold: float) -> DataFrame:
    """Compute exact similarities within each tile and return a spanning forest of the edges."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches_by_rows(batches, VECTORS_PER_BATCH):
            vectors = iter_vectors(batch)
            yield from zip(
                batch["tile"].to_pylist(), batch["node"].to_pylist(), vectors
            )

    def iter_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, tile in itertools.groupby(
            iter_members(batches), lambda member: member[0]
        ):
            _, nodes, vectors = zip(*tile)
            left, right = np.nonzero(weighted_jaccard(vectors) >= threshold - 1e-12)
            yield stars(np.take(nodes, left), np.take(nodes, right))

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forests = iter_forests(batches)
        while chunk := list(itertools.islice(forests, 1000)):
            yield pa.record_batch(
                list(map(np.concatenate, zip(*chunk))), ["node", "parent"]
            )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_partition, LINK_SCHEMA)
    )


def weighted_jaccard(
    vectors: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Return the strictly upper-triangular similarity matrix of `(shingles, counts, idf)` vectors.

    Similarity is the sum of minima divided by the sum of maxima. Each occurrence of a shingle is
    treated as a separate element, which turns the sum of minima into a matrix product over the
    elements shared by at least two texts.
    """
    shingles, counts, idf = map(np.concatenate, zip(*vectors))
    n = len(vectors)
    rows = np.repeat(
        np.repeat(np.arange(n), [len(vector[0]) for vector in vectors]), counts
    )
    element_ids = pd.factorize(np.repeat(shingles, counts) + ranges(0, counts))[0]
    weights = np.repeat(idf, counts)
    totals = np.bincount(rows, weights, n)

    is_shared = np.bincount(element_ids) > 1
    mask = is_shared[element_ids]
    rows = rows[mask]
    weights = weights[mask]
    columns = (np.cumsum(is_shared) - 1)[element_ids[mask]]
    intersections = np.zeros((n, n))
    n_shared = is_shared.sum()
    for start in range(0, n_shared, SHARED_PER_PRODUCT):
        in_chunk = (columns >= start) & (columns < start + SHARED_PER_PRODUCT)
        matrix = np.zeros((n, min(SHARED_PER_PRODUCT, n_shared - start)))
        matrix[rows[in_chunk], columns[in_chunk] - start] = np.sqrt(weights[in_chunk])
        intersections += matrix @ matrix.T
    return np.triu(intersections / (totals[:, None] + totals - intersections), 1)
