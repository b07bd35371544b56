"""Near-duplicate detection for embeddings using random projection LSH and a sliding window.

In each pass a vector's sort key is the sign bits of 64 random projections. Similar vectors share
long key prefixes and sort close together, so each is compared only with a window of its neighbours
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Prefix buckets that
are larger than the window fall back to an all-pairs comparison.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tacticmap.llm.arrays import to_padded_matrix, build_list_array
from tacticmap.llm.cluster import ship_package, stage
from tacticmap.llm.columns import as_long, pack_row, unpack_row
from tacticmap.llm.components import find_connected_components, contract_to_stars
from tacticmap.llm.numbering import with_global_rank
from tacticmap.llm.vectors import filter_finite_vectors, norm

MIN_COSINE = 0.95
WINDOW = 64
RECALL = 0.999
BLOCK_ROWS = 2048

_KEY_BITS = 64
_ROWS_PER_CHUNK = 256
_EPSILON = 1e-9


def cluster_by_embedding(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    *,
    window: int = WINDOW,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Runs enough passes to find a pair exactly at the threshold with probability ``recall``, however
    the vectors are distributed. More similar pairs have higher recall, and pairs below the
    threshold never match. Identical vectors are deduplicated before the search. A vector that
    matches at least half a ``window`` then gets an exact search for all its matches. Adds
    ``n_links`` (the number of other vectors matched directly), ``component_id`` (the smallest id in
    the connected component) and ``kept`` (whether that is the row's own id).

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing. A
    row with a null id also matches nothing and is kept. Shorter vectors are zero-padded. Rows with
    the same id all get the result of the vector that sorts first. Empty input gives empty output.
    Other columns pass through, unless an added column replaces them.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "min_cosine and recall lie between 0 and 1, and a window holds a vector"
        )
    ship_package(vectors.sparkSession)
    valid_vectors = stage(
        filter_finite_vectors(vectors, id_column, col(vector_column)).filter("norm > 0")
    )
    nodes = stage(
        valid_vectors.groupBy("vector").agg(
            F.min("id").alias("node"), count("*").alias("copies")
        )
    )
    n_nodes = nodes.count()
    n_passes = required_passes(n_nodes, min_cosine, window, recall)
    keys = stage(_sort_keys(nodes, n_passes, seed))
    window_edges = stage(
        _find_window_edges(nodes, keys, min_cosine, window, block_rows)
    )
    dense_clusters = stage(
        _symmetrize_edges(window_edges)
        .groupBy("node")
        .agg(expr(f"bool_or(in_crowd) OR 2 * count(*) >= {window} AS crowded"))
        .filter("crowded")
        .join(_components_from_edges(window_edges), "node")
        .selectExpr("node", "component AS crowd")
    )
    dense_edge_counts = stage(
        _count_dense_cluster_edges(nodes, dense_clusters, min_cosine, block_rows)
    )
    # A dense cluster's neighbours can saturate each other's windows, so add them to it and recount.
    cluster_neighbours = (
        dense_edge_counts.join(dense_clusters, "node", "anti")
        .groupBy("node")
        .agg(F.min("crowd"))
    )
    if not cluster_neighbours.isEmpty():
        dense_clusters = stage(dense_clusters.union(cluster_neighbours))
        dense_edge_counts = stage(
            _count_dense_cluster_edges(nodes, dense_clusters, min_cosine, block_rows)
        )

    sparse_nodes = nodes.join(dense_clusters, "node", "anti")
    prefix = shiftright("key", _KEY_BITS - _prefix_bits(n_nodes, window))
    buckets = keys.select("node", "pass", prefix.alias("prefix"))
    bucket_edges = _find_oversized_bucket_edges(
        sparse_nodes, buckets, min_cosine, window, block_rows
    )
    edges = stage(window_edges.select("src", "dst").union(bucket_edges).distinct())
    edge_counts = (
        _symmetrize_edges(edges)
        .join(dense_clusters, "node", "anti")
        .join(sparse_nodes.selectExpr("node AS other", "copies AS n_links"), "other")
        .select("node", "n_links")
        .union(dense_edge_counts.select("node", "n_links"))
    )
    all_edges = edges.union(dense_clusters).union(
        dense_edge_counts.select("node", "crowd")
    )
    components = _components_from_edges(all_edges.filter("src != dst"))
    results_by_vector = stage(
        nodes.join(components, "node", "left")
        .join(
            edge_counts.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .selectExpr(
            "vector",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    results_by_id = stage(
        valid_vectors.join(results_by_vector, "vector").select(
            "id", "n_links", "component"
        )
    )
    return unpack_row(
        pack_row(vectors, id=as_long(id_column)).join(results_by_id, "id", "left"),
        n_links=zeroifnull("n_links"),
        component_id=coalesce("component", "id"),
        kept=expr("component IS NULL OR component = id"),
    )


def required_passes(
    n_vectors: int, min_cosine: float, window: int, recall: float
) -> int:
    """Return the number of passes that finds a pair at the threshold with probability ``recall``.

    A pass finds the pair if both keys share a prefix: through the sliding window if it covers the
    whole prefix bucket, and through an all-pairs comparison otherwise.
    """
    collision_probability = (1 - math.acos(min_cosine) / math.pi) ** _prefix_bits(
        n_vectors, window
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_probability))


def _prefix_bits(n_vectors: int, window: int) -> int:
    """Return the prefix length that limits buckets to half a window, assuming uniform keys."""
    return max(1, math.ceil(math.log2(2 * max(n_vectors, 1) / window)))


def _sort_keys(nodes: DataFrame, n_passes: int, seed: int) -> DataFrame:
    """Compute the sort ``key`` of each ``node`` for each ``pass``."""

    @arrow_udf("array<bigint>")
    def compute_sort_keys(vectors: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(vectors).astype(float)
        keys = np.empty((len(matrix), n_passes), np.int64)
        for pass_index in range(n_passes):
            shape = (matrix.shape[1], _KEY_BITS)
            signs = (
                matrix
                @ np.random.default_rng([seed, pass_index]).standard_normal(shape)
                > 0
            )
            keys[:, pass_index] = np.packbits(signs, axis=1).view(">i8")[:, 0]
        return build_list_array([n_passes] * len(keys), keys.ravel())

    return nodes.select(
        "node", posexplode(compute_sort_keys("vector")).alias("pass", "key")
    )


def _find_window_edges(
    nodes: DataFrame, keys: DataFrame, min_cosine: float, window: int, block_rows: int
) -> DataFrame:
    """Return the distinct verified edges ``src`` < ``dst``, using a single sort for all passes.

    A vector that matches at least half a window is dense. Edges between dense vectors are counted
    later, so they are replaced by fewer edges, flagged ``in_crowd``, that preserve connectivity.
    """

    def find_block_edges(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        matrix = to_padded_matrix(block["vector"])
        ids = block["node"].to_numpy()
        pairs = []
        for start in range(0, len(ids), _ROWS_PER_CHUNK):
            chunk = matrix[start : start + _ROWS_PER_CHUNK + window]
            is_similar = (
                _cosine_similarities(chunk[:_ROWS_PER_CHUNK], chunk) >= min_cosine
            )
            pairs.append(start + np.argwhere(np.tril(np.triu(is_similar, 1), window)))
        edges = np.concatenate(pairs).T
        is_dense = (2 * np.bincount(edges.ravel()) >= window)[edges].all(axis=0)
        endpoints = ids[
            np.hstack([edges[:, ~is_dense], contract_to_stars(edges[:, is_dense])])
        ]
        in_dense_cluster = np.arange(endpoints.shape[1]) >= np.count_nonzero(~is_dense)
        return pa.table(
            {
                "src": endpoints.min(axis=0),
                "dst": endpoints.max(axis=0),
                "in_crowd": in_dense_cluster,
            }
        )

    ranked = with_global_rank(
        keys, ["pass", "key", xxhash64("pass", "node"), "node"], ["node"]
    )
    # Replicate each block's last vectors into the next so block boundaries don't truncate windows.
    block_ids = expr(
        f"sequence(rank div {block_rows}, (rank + {window}) div {block_rows})"
    )
    return (
        ranked.join(nodes, "node")
        .select("node", "rank", "vector", explode(block_ids).alias("block"))
        .groupBy("block")
        .applyInArrow(find_block_edges, "src bigint, dst bigint, in_crowd boolean")
        .filter("src < dst")
        .distinct()
    )


def _find_oversized_bucket_edges(
    nodes: DataFrame,
    buckets: DataFrame,
    min_cosine: float,
    window: int,
    block_rows: int,
) -> DataFrame:
    """Return all edges ``src`` < ``dst`` between ``nodes`` in buckets too large for the window.

    A bucket is a ``prefix`` within a ``pass``. Other nodes count towards its size because they also
    occupy window positions. Each bucket is hash-partitioned, with one tile per pair of partitions.
    """
    bucket_columns = ["pass", "prefix"]
    oversized_buckets = stage(
        buckets.join(nodes.selectExpr("node", "true AS wanted"), "node", "left")
        .groupBy(*bucket_columns)
        .agg(count("*").alias("n_rows"), count("wanted").alias("n_wanted"))
        .filter(f"n_rows > {window + 1} AND n_wanted > 1")
        .selectExpr(*bucket_columns, f"ceil(n_wanted / {block_rows}) AS n_parts")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        matrix = to_padded_matrix(tile["vector"])
        ids = tile["node"].to_numpy()
        is_left, is_right = (
            tile["part"].to_numpy() == tile[name].to_numpy()
            for name in ("down", "across")
        )
        rows, columns = np.nonzero(
            _cosine_similarities(matrix[is_left], matrix[is_right]) >= min_cosine
        )
        endpoints = np.stack([ids[is_left][rows], ids[is_right][columns]])
        edges = pa.table({"src": endpoints.min(axis=0), "dst": endpoints.max(axis=0)})
        return edges.filter(endpoints[0] != endpoints[1])

    return (
        buckets.join(oversized_buckets, bucket_columns)
        .join(nodes.select("node", "vector"), "node")
        .withColumn("part", expr("pmod(xxhash64(node), n_parts)"))
        .withColumn("other", expr("explode(sequence(0L, n_parts - 1))"))
        .withColumns(
            {"down": least("part", "other"), "across": greatest("part", "other")}
        )
        .groupBy(*bucket_columns, "down", "across")
        .applyInArrow(find_tile_edges, "src bigint, dst bigint")
    )


def _count_dense_cluster_edges(
    nodes: DataFrame, dense_clusters: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Count edges touching a dense cluster as partial ``n_links`` sums by ``crowd`` and ``node``.

    The cluster id ``crowd`` is a node reachable from all its members. Edges within the core are
    counted without comparison; non-core members and nearby non-members are compared with all
    members in tiles. No edges are emitted, but each output node is connected to its cluster.
    """
    candidates = stage(
        _find_dense_cluster_candidates(nodes, dense_clusters, min_cosine, block_rows)
    )
    cluster_sizes = candidates.groupBy("crowd").agg(
        expr("sum(if(core, copies, 0)) AS core_copies"),
        expr(f"ceil(count_if(NOT core) / {block_rows}) AS n_down"),
        expr(f"ceil(count_if(member) / {block_rows}) AS n_across"),
    )
    sized_candidates = candidates.join(stage(cluster_sizes), "crowd")

    def count_tile_edges(tile: pa.Table) -> pa.Table:
        matrix = to_padded_matrix(tile["vector"])
        ids, copies, is_query, is_member, is_core = (
            tile[name].to_numpy()
            for name in ("node", "copies", "asks", "member", "core")
        )
        is_similar = (
            _cosine_similarities(matrix[is_query], matrix[~is_query]) >= min_cosine
        )
        is_similar &= ids[is_query, None] != ids[~is_query]
        edge_counts = np.empty(len(ids), np.int64)
        edge_counts[is_query] = is_similar @ copies[~is_query]
        # Pairs of non-core members are compared twice, so count their edges only on the query side.
        edge_counts[~is_query] = copies[is_query] @ (
            is_similar & (is_core[~is_query] | ~is_member[is_query, None])
        )
        result = pa.table({"crowd": tile["crowd"], "node": ids, "n_links": edge_counts})
        return result.filter(edge_counts > 0)

    tile_counts = (
        _assign_tiles(
            sized_candidates.filter("NOT core"),
            sized_candidates.filter("member AND n_down > 0"),
        )
        .groupBy("crowd", "down", "across")
        .applyInArrow(count_tile_edges, "crowd bigint, node bigint, n_links bigint")
    )
    return tile_counts.union(
        sized_candidates.filter("core").selectExpr(
            "crowd", "node", "core_copies - copies"
        )
    )


def _find_dense_cluster_candidates(
    nodes: DataFrame, dense_clusters: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Pair each dense cluster (``crowd``) with every ``member`` and every node that may match one.

    A candidate's angle to the centroid is at most the cluster radius plus the threshold angle. Two
    clusters are compared only under the smaller cluster id. Members within half the threshold angle
    of the centroid all match each other and are flagged ``core``.
    """
    members = nodes.join(dense_clusters, "node")
    centroids = stage(
        members.select("crowd", norm("vector").alias("norm"), posexplode("vector"))
        .groupBy("crowd", "pos")
        .agg(expr("sum(col / norm) AS total"))
        .groupBy("crowd")
        .agg(expr("sort_array(collect_list(struct(pos, total))).total AS centre"))
    )
    dot_product = expr(
        "aggregate(transform(vector, (x, i) -> x * centre[i]), 0D, (a, b) -> a + b)"
    )
    # If members cancel out to a zero centroid, use the maximum radius so that nothing is pruned.
    cosine = coalesce(
        try_divide(dot_product, norm("vector") * norm("centre")), lit(-1.0)
    )
    radii = (
        members.join(centroids, "crowd")
        .groupBy("crowd")
        .agg(acos(greatest(F.min(cosine) - _EPSILON, lit(-1.0))).alias("radius"))
    )
    threshold_angle = math.acos(min_cosine)

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        matrix = to_padded_matrix(tile["vector"])
        is_query = tile["asks"].to_numpy()
        centroid_rows = tile.filter(is_query)
        node_rows = tile.filter(~is_query)
        with np.errstate(invalid="ignore"):
            cosines = np.nan_to_num(
                _cosine_similarities(matrix[is_query], matrix[~is_query])
            )
        cosine_bounds = (
            np.cos(
                np.minimum(centroid_rows["radius"].to_numpy() + threshold_angle, np.pi)
            )
            - _EPSILON
        )
        cluster_indices, node_indices = np.nonzero(cosines >= cosine_bounds[:, None])
        is_central = (
            cosines[cluster_indices, node_indices]
            > math.cos(threshold_angle / 2) + _EPSILON
        )
        cluster_ids = centroid_rows["crowd"].take(cluster_indices)
        node_ids = node_rows["node"].take(node_indices)
        return pa.table({"near": cluster_ids, "node": node_ids, "central": is_central})

    grid_shape = {
        "n_down": lit(centroids.count() // block_rows + 1),
        "n_across": lit(nodes.count() // block_rows + 1),
    }
    cluster_bounds = centroids.join(radii, "crowd").selectExpr(
        "crowd", "radius", "centre AS vector"
    )
    return (
        _assign_tiles(
            cluster_bounds.withColumns(grid_shape),
            nodes.select("node", "vector").withColumns(grid_shape),
        )
        .groupBy("down", "across")
        .applyInArrow(find_tile_candidates, "near bigint, node bigint, central boolean")
        .join(nodes, "node")
        .join(dense_clusters, "node", "left")
        .filter("crowd IS NULL OR crowd >= near")
        .withColumn("member", expr("crowd <=> near"))
        .withColumn("core", expr("member AND central"))
        .selectExpr("near AS crowd", "node", "copies", "vector", "member", "core")
    )


def _assign_tiles(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Replicate rows over ``n_down`` by ``n_across`` tiles to cover every query-target pair.

    The ``asks`` column flags query rows.
    """

    def replicate_rows(
        df: DataFrame, hash_axis: str, replica_axis: str, is_query: bool
    ) -> DataFrame:
        return df.selectExpr(
            "* EXCEPT (n_down, n_across)",
            f"{is_query} AS asks",
            f"pmod(xxhash64(vector), n_{hash_axis}) AS {hash_axis}",
            f"explode(sequence(0L, n_{replica_axis} - 1)) AS {replica_axis}",
        )

    return replicate_rows(queries, "down", "across", True).unionByName(
        replicate_rows(targets, "across", "down", False), allowMissingColumns=True
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (node, other)", "*")


def _components_from_edges(edges: DataFrame) -> DataFrame:
    return find_connected_components(
        edges.selectExpr("src AS node", "array(dst) AS neighbours")
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.astype(float)
    right = right.astype(float)
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return left @ right.T / norm_products
