"""Find near-duplicate embeddings with an inverted multi-index.

1. Identical vectors are merged into one node, so exact duplicates add no further cost.
2. Each node is assigned to a home cell and also probes the nearest other cells. The search radius
   is calibrated to the target recall against a brute-force search on a sample of the nodes.
3. A pair of nodes is compared only in the lower of their two home cells, so at most once.
   Oversized cells are split into tiles of bounded size.
4. Nodes are shuffled to their tiles as compact sketches, which prune most pairs with no false
   negatives. Full vectors are joined in only for the remaining candidates. Exact cosine
   similarities then give the node degrees and a spanning forest.
5. The nodes near the centroid of an oversized cell, its core, form a clique by the triangle
   inequality and need no pairwise comparison. The cost of a large, dense cluster is therefore
   roughly linear in its size rather than quadratic.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from halfstar.llm.arrays import (
    flatten_lists,
    split_batches_by_rows,
    runs,
    list_lengths,
    rebatch_by_key,
)
from halfstar.llm.bloom import bloom_might_contain
from halfstar.llm.columns import let
from halfstar.llm.components import connected_components, stars
from halfstar.llm.multi_index import MultiIndex
from halfstar.llm.vector_sketches import Sketcher
from halfstar.operators.joins import lookup_join
from halfstar.runtime import literal_table, materialize, shuffle_partitions

# Limits on the vectors and total values used to fit the codebooks, and on the number of those
# vectors used as queries to measure recall.
SAMPLE_VECTORS = 1 << 15
SAMPLE_VALUES = 1 << 21
SAMPLE_QUERIES = 512

NODES_PER_CELL, MOST_CODEWORDS = 32, 4096
VECTORS_PER_PRODUCT = 1024
DETOUR_STEP = 2.0**-10

# For task sizing, a tile row costs its value count plus `ROW_LOAD` overhead for its keys and roles.
ROW_LOAD, VALUES_PER_TASK = 16, 1 << 24

CELL = ["scope", "cell"]
MEETING = [*CELL, "meeting"]
ROLES = ["hosts", "attends", "hosts_anywhere"]
LINKED = "node BIGINT, n_links BIGINT, parent BIGINT"


class VectorDedupSettings(NamedTuple):
    """The cosine similarity threshold for near duplicates and the target recall of the search.

    With a `recall` of 1, every cell is probed. `slice_nodes` only affects task size.
    """

    threshold: float = 0.98
    recall: float = 0.999
    slice_nodes: int = 1024
    seed: int = 1


class VectorDedupResult(NamedTuple):
    """`[vec_id, n_links, component_id, kept]` rows, the search radius and the measured recall."""

    vectors: DataFrame
    reach: float
    recall: float


def find_duplicate_vectors(
    vectors: DataFrame,
    within: str | None = None,
    settings: VectorDedupSettings = VectorDedupSettings(),
) -> VectorDedupResult:
    """Link `[vec_id, embedding]` rows by cosine similarity and add link counts and components.

    If `within` is set, only rows with the same non-null value in that column are compared. Vectors
    that are null, all zero, or contain a null or non-finite value are never compared. Short vectors
    are zero-padded. Each row counts as a separate vector, so duplicate rows link to each other.
    `component_id` is the smallest id in the connected component, or null if all its ids are null,
    and `kept` marks every row with that id. Empty input gives an empty result, and extra columns
    are ignored.
    """
    if not (0 < settings.threshold < 1 and 0 < settings.recall <= 1):
        raise ValueError(
            f"the threshold and the recall must lie between 0 and 1: {settings}"
        )
    rows = _add_digests(vectors, col(within) if within else lit(True))
    nodes = _merge_exact_duplicates(rows.filter("digest IS NOT NULL"))
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    scopes = nodes.groupBy("scope")
    scopes = scopes.agg(
        count("*").alias("n"), F.max(F.size("embedding")).alias("width")
    )
    n_nodes, max_scope_size, width = scopes.agg(
        F.sum("n"), F.max("n"), F.max("width")
    ).first()
    if not n_nodes:
        no_links = literal_table(vectors.sparkSession, [], LINKED)
        return VectorDedupResult(_propagate_to_rows(rows, nodes, no_links), 0.0, 1.0)

    sample = _sample_nodes(
        nodes, n_nodes, min(SAMPLE_VECTORS, SAMPLE_VALUES // width + 1)
    )
    n_codewords = min(
        math.ceil(math.sqrt(max_scope_size / NODES_PER_CELL)), MOST_CODEWORDS
    )
    spacing = math.sqrt(1 - settings.threshold)
    index = MultiIndex.fit(
        _to_unit_vectors(sample, width), n_codewords, spacing, settings.seed
    )
    reach, recall = _calibrate_search_radius(nodes, sample, index, width, settings)

    links = _link(
        nodes, materialize(_assign_cells(nodes, index, width, reach)), width, settings
    )
    return VectorDedupResult(
        _propagate_to_rows(rows, nodes, materialize(links)), reach, recall
    )


def _add_digests(vectors: DataFrame, scope: Column) -> DataFrame:
    """Return `[vec_id, scope, embedding, digest]`. The 128-bit digest is null for invalid rows."""
    rows = vectors.select("vec_id", scope.alias("scope"), "embedding")
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        col("scope").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    digest = struct(xxhash64("scope", "embedding"), xxhash64("embedding", "scope"))
    return rows.withColumn("digest", when(is_valid, digest))


def _merge_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate by digest and add `n_rows`. Only possible duplicate vectors are shuffled."""
    duplicate_digests = materialize(rows.groupBy("digest").count().filter("count > 1"))
    maybe_duplicate = bloom_might_contain(duplicate_digests, "digest")
    merged = rows.filter(maybe_duplicate).groupBy("digest", "scope")
    merged = merged.agg(
        first("embedding").alias("embedding"),
        F.min("vec_id").alias("vec_id"),
        count("*").alias("n_rows"),
    )
    return merged.unionByName(
        rows.filter(~maybe_duplicate).withColumn("n_rows", lit(1))
    )


def _sample_nodes(nodes: DataFrame, n_nodes: int, size: int) -> pa.Table:
    """Collect the `size` nodes with the smallest digests, a sample independent of row order."""
    fraction = (2 * size + 64) / n_nodes
    candidates = nodes.filter(col("digest.col1") <= (2 * fraction - 1) * 2.0**63)
    return (
        candidates.orderBy("digest")
        .limit(size)
        .select("node", "scope", "embedding")
        .toArrow()
    )


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Return the embeddings as an L2-normalised matrix, avoiding overflow and underflow."""
    lengths = list_lengths(rows["embedding"])
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = flatten_lists(rows["embedding"])
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _calibrate_search_radius(
    nodes: DataFrame,
    sample: pa.Table,
    index: MultiIndex,
    width: int,
    settings: VectorDedupSettings,
) -> tuple[float, float]:
    """Return the search radius that meets the target recall, and its recall on the sample.

    The sample may have no links, or only links within one dense cluster. The radius must therefore
    also cover synthetic neighbours, generated by rotating each sample vector towards another until
    its similarity to the original equals the threshold.
    """
    queries = sample.slice(0, SAMPLE_QUERIES)
    query_vectors = _to_unit_vectors(queries, width)
    query_nodes = queries["node"].to_numpy()
    query_scopes = queries["scope"].to_numpy()

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, VECTORS_PER_PRODUCT):
            unit_vectors = _to_unit_vectors(batch, width)
            query_idx, match_idx = np.nonzero(
                query_vectors @ unit_vectors.T >= settings.threshold
            )
            is_link = (
                query_scopes[query_idx] == batch["scope"].to_numpy(False)[match_idx]
            )
            is_link &= query_nodes[query_idx] != batch["node"].to_numpy()[match_idx]
            radii = index.meeting_detours(
                query_vectors, unit_vectors, query_idx[is_link], match_idx[is_link]
            )
            bins, n = np.unique(np.ceil(radii / DETOUR_STEP), return_counts=True)
            yield pa.record_batch({"detour": bins * DETOUR_STEP, "n": n})

    histogram = nodes.select(sample.column_names).mapInArrow(
        brute_force_search, "detour DOUBLE, n BIGINT"
    )
    radii, counts = (
        c.to_numpy() for c in histogram.groupBy("detour").sum("n").toArrow().columns
    )

    chunks = (
        _to_unit_vectors(batch, width)
        for batch in split_batches_by_rows(sample.to_batches(), VECTORS_PER_PRODUCT)
    )
    synthetic_radii = [
        _detours_at_threshold(unit_vectors, index, settings.threshold)
        for unit_vectors in chunks
    ]
    reach = (
        np.quantile(np.concatenate(synthetic_radii), settings.recall)
        if settings.recall < 1
        else np.inf
    )
    if not len(counts):
        return float(reach), 1.0
    reach = max(
        reach,
        np.quantile(radii, settings.recall, weights=counts, method="inverted_cdf"),
    )
    return float(reach), float(np.average(radii <= reach, weights=counts))


def _detours_at_threshold(
    unit_vectors: np.ndarray, index: MultiIndex, threshold: float
) -> np.ndarray:
    others = np.roll(unit_vectors, 1, axis=0)
    orthogonal = (
        others - (others * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    neighbours = threshold * unit_vectors + math.sqrt(1 - threshold**2) * orthogonal
    indices = np.arange(len(unit_vectors))
    return index.meeting_detours(unit_vectors, neighbours, indices, indices)


def _assign_cells(
    nodes: DataFrame, index: MultiIndex, width: int, reach: float
) -> DataFrame:
    """Return `[node, scope, sketch, cell, is_home]` for home cells and lower cells within `reach`."""

    def probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, VECTORS_PER_PRODUCT):
            unit_vectors = _to_unit_vectors(batch, width)
            steps = list(index.traverse(unit_vectors, reach))
            sketches = Sketcher(width).pack(unit_vectors)
            row_idx, cells = map(np.concatenate, zip(*steps))
            home_cells = steps[0][1][row_idx]
            visits = batch.select(["node", "scope"]).append_column("sketch", sketches)
            visits = visits.take(row_idx).append_column("cell", pa.array(cells))
            yield visits.append_column("is_home", pa.array(cells == home_cells)).filter(
                cells <= home_cells
            )

    node_ddl = nodes.select("node", "scope").schema.toDDL()
    schema = f"{node_ddl}, sketch BINARY, cell BIGINT, is_home BOOLEAN"
    return nodes.select("node", "scope", "embedding").mapInArrow(probe_cells, schema)


def _link(
    nodes: DataFrame, visits: DataFrame, width: int, settings: VectorDedupSettings
) -> DataFrame:
    """Return `LINKED` rows: partial link counts per node, and a parent in its component if known."""
    vectors = nodes.select("node", "n_rows", "embedding")
    cores = _find_dense_cores(
        vectors, visits.filter("is_home").drop("is_home"), settings
    )
    is_home, all_rows = col("is_home"), lit(True)
    if cores is None:
        return _verify(
            vectors, _assign_cell_roles(visits, 0, is_home, all_rows), width, settings
        )

    # Home nodes outside the core are compared with every node in the cell. Core nodes then only
    # need to be compared with nodes probing from other cells.
    visits = visits.join(
        cores.select("node", lit(True).alias("in_core")), "node", "left"
    )
    in_core = col("in_core").isNotNull()
    members = _assign_cell_roles(visits, 0, is_home & ~in_core, all_rows)
    members = members.union(_assign_cell_roles(visits, 1, is_home & in_core, ~is_home))
    verified = _verify(vectors, materialize(members), width, settings)

    cliques = cores.groupBy(CELL).agg(
        F.sum("n_rows").alias("size"),
        F.min("node").alias("parent"),
        count("*").alias("n"),
    )
    cliques = lookup_join(cores, materialize(cliques), CELL, counts="n")
    return verified.union(cliques.select("node", col("size") - col("n_rows"), "parent"))


def _assign_cell_roles(
    visits: DataFrame, group_id: int, hosts: Column, attends: Column
) -> DataFrame:
    roles = {"meeting": lit(group_id), "hosts": hosts, "attends": attends}
    return (
        visits.filter(hosts | attends)
        .withColumns(roles)
        .select("node", "sketch", *CELL, *roles)
    )


def _find_dense_cores(
    vectors: DataFrame, home_cells: DataFrame, settings: VectorDedupSettings
) -> DataFrame | None:
    """Return `[*CELL, node, n_rows]` within half the threshold angle of an oversized cell's centroid."""
    oversized_cells = home_cells.groupBy(CELL).agg(count("*").alias("n"))
    oversized_cells = materialize(
        oversized_cells.filter(col("n") > settings.slice_nodes)
    )
    if oversized_cells.isEmpty():
        return None
    cell_nodes = (
        lookup_join(home_cells, oversized_cells, CELL, counts="n")
        .dropna()
        .join(vectors, "node")
    )
    cell_nodes = materialize(
        cell_nodes.withColumn("embedding", _normalise_vector(col("embedding")))
    )

    by_dimension = cell_nodes.select(*CELL, "n", posexplode("embedding")).groupBy(
        *CELL, "n", "pos"
    )
    dimension_sums = by_dimension.agg(
        struct("pos", F.sum("col").alias("total")).alias("axis")
    ).groupBy(*CELL, "n")
    centroids = dimension_sums.agg(
        _normalise_vector(sort_array(collect_list("axis"))["total"]).alias("centre")
    )
    with_centroids = lookup_join(
        cell_nodes.drop("n"), materialize(centroids), CELL, counts="n"
    )
    half_angle_cosine = math.sqrt((1 + settings.threshold) / 2) + 1e-12
    core_nodes = with_centroids.filter(
        _dot(col("embedding"), col("centre")) >= half_angle_cosine
    )
    return materialize(core_nodes.select(*CELL, "node", "n_rows"))


def _dot(a: Column, b: Column) -> Column:
    products = zip_with(a, b, lambda x, y: coalesce(x * y, lit(0.0)))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _normalise_vector(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda divisor: transform(values, lambda x: try_divide(x, divisor))
        )

    scaled = divide(vector, greatest(array_max(vector), -array_min(vector)))
    return let(scaled, lambda scaled: divide(scaled, sqrt(_dot(scaled, scaled))))


def _tiles(members: DataFrame, slices: DataFrame) -> DataFrame:
    """Split each `MEETING` group into tiles, pairing a left (`hosts`) and right (`attends`) slice."""
    members = lookup_join(members, slices, MEETING, counts="n").filter("n IS NOT NULL")
    left_slice, right_slice = (
        pmod(xxhash64("node"), col(n)) for n in ("rows", "columns")
    )
    rows, columns = (sequence(lit(0), col(n) - 1) for n in ("rows", "columns"))
    left_tiles = transform(columns, lambda column: left_slice * col("columns") + column)
    right_tiles = transform(rows, lambda row: row * col("columns") + right_slice)
    tile_indices = array_union(
        when(col("hosts"), left_tiles).otherwise(array()),
        when(col("attends"), right_tiles).otherwise(array()),
    )
    tile_idx = col("place")
    return members.withColumn("place", explode(tile_indices)).select(
        "node",
        "sketch",
        unhex(md5(to_json(struct(*MEETING, tile_idx)))).alias("tile"),
        (col("hosts") & (floor(tile_idx / col("columns")) == left_slice)).alias(
            "hosts"
        ),
        (col("attends") & (tile_idx % col("columns") == right_slice)).alias("attends"),
        col("hosts").alias("hosts_anywhere"),
    )


def _verify(
    vectors: DataFrame, members: DataFrame, width: int, settings: VectorDedupSettings
) -> DataFrame:
    """Compare all `hosts` rows with all `attends` rows per `MEETING` group, giving `LINKED` rows."""
    slices = members.groupBy(MEETING).agg(
        ceil(count_if("hosts") / settings.slice_nodes).alias("rows"),
        ceil(count_if("attends") / settings.slice_nodes).alias("columns"),
        count("*").alias("n"),
    )
    slices = materialize(slices.filter("rows > 0 AND columns > 0 AND n > 1"))
    n_copies = slices.agg(F.sum(col("n") * least("rows", "columns"))).first()[0] or 0
    sketcher = Sketcher(width)

    def filter_candidates(
        tiles: pa.RecordBatch, tile_ids: np.ndarray
    ) -> pa.RecordBatch:
        is_candidate = _has_candidate_match(
            tiles, tile_ids, sketcher, settings.threshold
        )
        return tiles.drop_columns("sketch").filter(is_candidate)

    def verify_candidates(
        tiles: pa.RecordBatch, tile_ids: np.ndarray
    ) -> pa.RecordBatch:
        results = [
            _compare_tile(tiles[a:b], width, settings.threshold)
            for a, b in runs(tile_ids)
        ]
        node, n_links, parent = map(np.concatenate, zip(*results))
        return pa.record_batch({"node": node, "n_links": n_links, "parent": parent})

    tiles = _tiles(members, slices)
    schema = tiles.drop("sketch").schema.toNullable().toDDL()
    tiles = materialize(
        _map_tiles(
            tiles, n_copies * (sketcher.n_bytes + ROW_LOAD), filter_candidates, schema
        )
    )
    n_values = tiles.count() * (width + ROW_LOAD)
    tiles = tiles.join(vectors.filter(bloom_might_contain(tiles, "node")), "node")
    return _map_tiles(tiles, n_values, verify_candidates, LINKED)


def _map_tiles(
    tiles: DataFrame,
    n_values: int,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `func` with batches of complete tiles, each sorted by node, and their per-row tile ids."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return itertools.starmap(func, rebatch_by_key(batches, "tile"))

    n_partitions = max(
        shuffle_partitions(tiles.sparkSession), n_values // VALUES_PER_TASK
    )
    sorted_tiles = tiles.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", "node"
    )
    return sorted_tiles.mapInArrow(process_partition, schema)


def _get_role_masks(tiles: pa.RecordBatch) -> np.ndarray:
    return np.array([tiles[role].to_numpy(False) for role in ROLES])


def _build_candidate_pairs(
    roles: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return left and right row indices and a mask of pairs to compare, given one tile's `ROLES`."""
    is_left, is_right, is_left_in_any_tile = roles
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    # A pair of left-side nodes appears in both orders, so keep only one.
    return (
        left_rows,
        right_rows,
        ~is_left_in_any_tile[right_rows] | (left_rows[:, None] < right_rows),
    )


def _has_candidate_match(
    tiles: pa.RecordBatch, tile_ids: np.ndarray, sketcher: Sketcher, threshold: float
) -> np.ndarray:
    """Return a mask of the rows that may have a match in their tile, based on the sketches."""
    sketches = sketcher.unpack(tiles["sketch"])
    roles = _get_role_masks(tiles)
    is_candidate = np.zeros(len(tiles), bool)
    for start, stop in runs(tile_ids):
        left_rows, right_rows, pair_mask = _build_candidate_pairs(roles[:, start:stop])
        left_rows = start + left_rows
        right_rows = start + right_rows
        may_match = pair_mask & sketcher.may_reach(
            sketches[left_rows], sketches[right_rows], threshold
        )
        is_candidate[left_rows[may_match.any(axis=1)]] = is_candidate[
            right_rows[may_match.any(axis=0)]
        ] = True
    return is_candidate


def _compare_tile(
    tile: pa.RecordBatch, width: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Compute the `LINKED` columns for one tile, whose rows must be sorted by node."""
    unit_vectors = _to_unit_vectors(tile, width)
    nodes = tile["node"].to_numpy()
    n_rows = tile["n_rows"].to_numpy()
    left_rows, right_rows, pair_mask = _build_candidate_pairs(_get_role_masks(tile))
    src, dst = np.nonzero(
        pair_mask & (unit_vectors[left_rows] @ unit_vectors[right_rows].T >= threshold)
    )
    src, dst = left_rows[src], right_rows[dst]

    n_links = np.zeros(len(tile), np.int64)
    parents = np.arange(len(tile))
    np.add.at(n_links, src, n_rows[dst])
    np.add.at(n_links, dst, n_rows[src])
    children, roots = stars(src, dst)
    parents[children] = roots
    return nodes[n_links > 0], n_links[n_links > 0], nodes[parents[n_links > 0]]


def _propagate_to_rows(
    rows: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Join each node's link count and connected component back to the input rows."""
    forest = connected_components(
        links.filter("node != parent").select("node", "parent")
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = nodes.join(degrees, "node", "left").join(forest, "node", "left")
    nodes = nodes.select(
        "digest",
        "vec_id",
        "n_rows",
        (coalesce("n_links", lit(0)) + col("n_rows") - 1).alias("n_links"),
        coalesce("parent", "node").alias("root"),
    )
    nodes = materialize(nodes.filter("n_links > 0"))
    representatives = nodes.groupBy("root").agg(
        F.min("vec_id").alias("leader"), count("*").alias("n")
    )
    nodes = lookup_join(
        nodes.drop("vec_id"), materialize(representatives), "root", counts="n"
    )

    rows = lookup_join(rows.select("vec_id", "digest"), materialize(nodes), "digest")
    component_id = coalesce("leader", "vec_id").cast("bigint")
    return rows.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
