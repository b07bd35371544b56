"""Exact top-k inner-product search over vectors bucketed by norm.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (2015). Dividing a query's current k-th best score by its norm and a bucket's maximum norm
gives the cosine similarity threshold for that bucket. If it exceeds 1, the bucket is skipped.
Otherwise its vectors are pruned by norm or by coordinate, and the remaining candidates are scored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, xxhash64
from pyspark.sql.types import IntegralType

from tacticmap.llm.arrays import to_padded_matrix
from tacticmap.llm.cluster import ship_package, stage
from tacticmap.llm.numbering import with_global_rank
from tacticmap.llm.vectors import filter_finite_vectors
from tacticmap.operators.joins import broadcast_if_small
from tacticmap.operators.ordering import top_per_group

TOP_K = 20
BUCKET_ROWS = 1024
SHARD_BUCKETS = 8
BLOCK_QUERIES = 2048

# Inner products of integer vectors with norms below this limit cannot overflow a bigint.
MAX_INTEGER_NORM = 3e9

_TILE_KEY = ("shard", "block")
_WAVE_GROWTH = 8
_FOCUS_COORDINATES = 4
# Approximate cost of scoring scattered pairs relative to scoring a dense block.
_SCATTER_COST = 16
_TRIAL_STRIDE = 16
# Tolerance for pruning bounds, well above floating-point rounding error.
_EPSILON = 1e-7
_QUERIES_PER_CHUNK = 512
_VALUES_PER_CHUNK = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = TOP_K,
    *,
    bucket_rows: int = BUCKET_ROWS,
    shard_buckets: int = SHARD_BUCKETS,
    block_queries: int = BLOCK_QUERIES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, excluding the query's own id.

    Vectors are sorted by norm and split into shards of ``shard_buckets`` buckets. Each task
    searches one shard for one block of queries. Shards are searched in descending norm order, in
    waves of increasing size, and a query skips shards whose maximum norm is too small to improve
    its current top k.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; ties go to the smaller id.
    Scores are exact bigints if both inputs hold integers, and doubles otherwise. A row is dropped
    if its id, its vector or any component is null or non-finite, or if an integer vector's norm is
    at least ``MAX_INTEGER_NORM``. Rows are deduplicated by id, keeping the vector that sorts first.
    Vectors with fewer dimensions are zero-padded. If either input is empty, so is the result. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(vectors.sparkSession)
    vector_types = (
        df.select(vector_column).schema[0].dataType for df in (queries, vectors)
    )
    is_integer = all(
        isinstance(dtype.elementType, IntegralType) for dtype in vector_types
    )
    element_type = "bigint" if is_integer else "double"

    def stage_valid_vectors(df: DataFrame) -> DataFrame:
        finite_df = filter_finite_vectors(
            df, id_column, col(vector_column).cast(f"array<{element_type}>")
        )
        return stage(
            finite_df.filter(col("norm") < MAX_INTEGER_NORM)
            if is_integer
            else finite_df
        )

    valid_queries_df = stage_valid_vectors(queries)
    n_blocks = valid_queries_df.count() // block_queries + 1
    valid_queries_df = valid_queries_df.withColumn(
        "block", pmod(xxhash64("id"), lit(n_blocks))
    )
    shards_df = with_global_rank(
        stage_valid_vectors(vectors), [desc("norm"), "id"], ["id", "vector", "norm"]
    ).withColumn("shard", expr(f"(rank - 1) div {bucket_rows * shard_buckets}"))

    max_norms_df = broadcast_if_small(
        shards_df.groupBy("shard").agg(F.max("norm").alias("longest"))
    )
    top_k_df = valid_queries_df.selectExpr(
        "id AS query_id", "id AS vec_id", f"{element_type}(0) AS score"
    ).limit(0)
    order = [desc("score"), "vec_id"]

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(block, shard, k, bucket_rows)

    start_shard, n_shards = 0, max_norms_df.count()
    while start_shard < n_shards:
        end_shard = min(n_shards, max(1, _WAVE_GROWTH * start_shard))
        query_shards_df = (
            _with_thresholds(valid_queries_df, top_k_df, k)
            .withColumn(
                "shard", expr(f"explode(sequence({start_shard}L, {end_shard - 1}L))")
            )
            .join(max_norms_df, "shard")
            .filter(f"norm * longest * {1 + _EPSILON}D >= threshold")
        )
        tiles_df = shards_df.join(
            broadcast_if_small(query_shards_df.select(*_TILE_KEY).distinct()), "shard"
        )
        matches_df = (
            query_shards_df.select(*_TILE_KEY, "id", "vector", "threshold")
            .groupBy(*_TILE_KEY)
            .cogroup(tiles_df.select(*_TILE_KEY, "id", "vector").groupBy(*_TILE_KEY))
            .applyInArrow(search_tile, top_k_df.schema.toNullable())
        )
        top_k_df = stage(
            top_per_group(top_k_df.union(matches_df), ["query_id"], order, k).select(
                *top_k_df.columns
            )
        )
        start_shard = end_shard
    ranked_df = top_per_group(top_k_df, ["query_id"], order, k, "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _with_thresholds(queries: DataFrame, top_k_df: DataFrame, k: int) -> DataFrame:
    """Add ``threshold``, the minimum score needed to enter each query's current top ``k``."""
    thresholds_df = top_k_df.groupBy(col("query_id").alias("id")).agg(
        expr(f"if(count(*) = {k}, double(min(score)), NULL) AS threshold")
    )
    return queries.join(thresholds_df, "id", "left").fillna(
        {"threshold": float("-inf")}
    )


def search_shard(
    block: pa.Table, shard: pa.Table, k: int, bucket_rows: int
) -> pa.Table:
    """Return the top ``k`` matches for each query in ``block``, pruning by its ``threshold``."""
    queries = to_padded_matrix(block["vector"], _FOCUS_COORDINATES)
    n_dims = queries.shape[1]
    vectors = to_padded_matrix(shard["vector"], n_dims)[:, :n_dims]
    norm_order = np.argsort(-np.linalg.norm(vectors, axis=1))
    vectors, vector_ids = vectors[norm_order], shard["id"].to_numpy()[norm_order]
    buckets = [
        Bucket(
            vectors[start : start + bucket_rows],
            vector_ids[start : start + bucket_rows],
        )
        for start in range(0, len(vectors), bucket_rows)
    ]
    query_ids = block["id"].to_numpy()
    thresholds = block["threshold"].to_numpy()
    chunks = np.array_split(
        np.arange(len(queries)), len(queries) // _QUERIES_PER_CHUNK + 1
    )
    return pa.concat_tables(
        _search_buckets(queries[chunk], query_ids[chunk], thresholds[chunk], buckets, k)
        for chunk in chunks
    )


def _search_buckets(
    queries: np.ndarray,
    ids: np.ndarray,
    thresholds: np.ndarray,
    buckets: list["Bucket"],
    k: int,
) -> pa.Table:
    query_rows = np.empty(0, int)
    vector_ids = np.empty(0, np.int64)
    scores = np.empty(0, queries.dtype)
    for bucket in buckets:
        for rows, columns in bucket.candidates(queries, thresholds, k + 1):
            not_self_match = ids[rows] != bucket.ids[columns]
            rows = rows[not_self_match]
            columns = columns[not_self_match]
            query_rows = np.concatenate([query_rows, rows])
            vector_ids = np.concatenate([vector_ids, bucket.ids[columns]])
            scores = np.concatenate(
                [scores, *_iter_inner_products(queries, bucket.vectors, rows, columns)]
            )
        order = np.lexsort((vector_ids, -scores, query_rows))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        kth = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[query_rows[kth]] = np.maximum(
            thresholds[query_rows[kth]], scores[kth]
        )
        query_rows = query_rows[top_k]
        vector_ids = vector_ids[top_k]
        scores = scores[top_k]
    return pa.table(
        {"query_id": ids[query_rows], "vec_id": vector_ids, "score": scores}
    )


def _iter_inner_products(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> Iterator[np.ndarray]:
    chunk_size = _VALUES_PER_CHUNK // queries.shape[1] + 1
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        yield (queries[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)


class Bucket:
    """Vectors with similar norms, sorted by descending norm."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self._lengths, directions = _norms_and_directions(vectors)
        self._angles = np.arccos(directions.T)

    def candidates(
        self, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> Iterator[Pairs]:
        """Yield (query, vector) indices covering each query's top ``k`` that meet its threshold."""
        norms, directions = _norms_and_directions(queries)
        max_scores = norms * self._lengths[0]
        min_scores = thresholds - _EPSILON * max_scores
        active = np.flatnonzero(max_scores >= min_scores)
        norms = norms[active]
        directions = directions[active]
        min_scores = min_scores[active]

        can_prune = min_scores > 0
        min_cosines = np.divide(
            min_scores,
            max_scores[active],
            out=np.full(len(active), -1.0),
            where=can_prune,
        )
        n_norm_candidates = np.searchsorted(
            -self._lengths, -min_cosines * self._lengths[0], side="right"
        )
        n_coord_candidates = self._aligned(directions, min_cosines, _TRIAL_STRIDE).mean(
            axis=1
        ) * len(self.ids)
        use_coord_pruning = n_coord_candidates * _SCATTER_COST < n_norm_candidates

        candidate_mask = self._aligned(
            directions[use_coord_pruning], min_cosines[use_coord_pruning], 1
        )
        rows, columns = np.nonzero(candidate_mask)
        yield active[use_coord_pruning][rows], columns

        # Batch queries with similar candidate counts into one matrix multiplication.
        scan_sizes = 1 << np.frexp(n_norm_candidates)[1]
        for n_vectors in np.unique(scan_sizes[~use_coord_pruning]):
            group = np.flatnonzero(~use_coord_pruning & (scan_sizes == n_vectors))
            approx_scores = queries[active[group]].astype(float) @ self.vectors[
                :n_vectors
            ].T.astype(float)
            cutoffs = min_scores[group]
            if approx_scores.shape[1] > k:
                kth_scores = np.partition(approx_scores, -k, axis=1)[:, -k]
                cutoffs = np.maximum(
                    cutoffs, kth_scores - _EPSILON * max_scores[active[group]]
                )
            rows, columns = np.nonzero(approx_scores >= cutoffs[:, None])
            yield active[group][rows], columns

    def _aligned(
        self, directions: np.ndarray, min_cosines: np.ndarray, stride: int
    ) -> np.ndarray:
        """Test whether each ``stride``-th vector could meet each query's cosine threshold.

        Prunes on the query's largest-magnitude coordinates: the angle between two vectors is at
        least the difference between their angles to any axis.
        """
        focus_axes = np.argpartition(
            -np.abs(directions), _FOCUS_COORDINATES - 1, axis=1
        )
        max_angles = np.arccos(np.clip(min_cosines, -1, 1))[:, None] + _EPSILON
        angles = self._angles[:, ::stride]
        feasible = np.ones((len(directions), angles.shape[1]), bool)
        for axes in focus_axes.T[:_FOCUS_COORDINATES]:
            query_angles = np.arccos(directions[np.arange(len(axes)), axes])
            feasible &= np.abs(angles[axes] - query_angles[:, None]) <= max_angles
        return feasible


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, np.clip(vectors / np.where(norms > 0, norms, 1)[:, None], -1, 1)
