"""Approximate nearest neighbour search by cosine similarity, using LSH collision counting.

Each random projection indexes the vectors in one sorted array. A query centres a window on its
projected value in every array, and vectors that fall in enough windows are scored exactly. The
windows widen, without rebuilding the index, until the top k lie within the search radius (Huang
et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search", 2015).

Vectors are hash-partitioned into shards and queries into blocks, and each task searches one block
against one shard. Neither side is broadcast, and dense clusters of similar vectors are spread
across all shards.
"""

from math import ceil, erf, sqrt
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.columns import to_column
from tallyhouse.llm.arrays import concat_ranges, find_runs
from tallyhouse.plans.sizing import repartition_for_fanout

# Window half-width at radius 1; best separates near from far for an approximation ratio of 2.
_HALF_WINDOW = 1.36
_RADIUS_GROWTH_FACTOR = 1.5
_MIN_RADIUS, _DIAMETER = 0.02, 2.0
_RADIUS_PROBES = 32
_COUNTERS_PER_BATCH = 1 << 18
_VALUES_PER_BATCH = 1 << 17


class IndexOptions(NamedTuple):
    """Index and partitioning settings for the nearest neighbour search.

    Each true neighbour is found with a probability of about `recall` or higher. More
    `projections` leave fewer candidates to rerank. Each task holds about `shard_rows` vectors
    and `block_rows` queries.
    """

    recall: float = 0.97
    projections: int = 192
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    options: IndexOptions = IndexOptions(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_same_id: bool = True,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, a one-based `rank`, `neighbour_id` and the exact `cosine` similarity.

    Both inputs must have the same integer id and vector columns; other columns are ignored. Ties
    are broken by the smaller id, and if there are `k` or fewer candidates, all are returned. Rows
    are skipped if the id is null, or if the vector is null, zero or contains a null or non-finite
    value. Only vectors of the same dimension are compared. Queries are deduplicated; duplicate
    candidates are returned once per occurrence.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = (
        _select_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    num_shards = max(1, ceil(vectors.count() / options.shard_rows))
    num_blocks = max(1, ceil(queries.count() / options.block_rows))
    tile_keys = ["shard", "block", "dimensions"]

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(bucket_col, pmod("key", lit(num_buckets)).cast("int"))
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return repartition_for_fanout(replicated, tile_keys)

    # Salt with the partition id to spread duplicate rows; unlike a random salt it is stable on retry.
    salted_vectors = vectors.withColumn(
        "key", xxhash64("id", "vector", spark_partition_id())
    )
    distinct_queries = queries.distinct().withColumn("key", xxhash64("id", "vector"))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, options, exclude_same_id)

    candidates = (
        assign_tiles(distinct_queries, "block", num_blocks, "shard", num_shards)
        .groupBy(tile_keys)
        .cogroup(
            assign_tiles(
                salted_vectors, "shard", num_shards, "block", num_blocks
            ).groupBy(tile_keys)
        )
        .applyInArrow(
            search, "query_id bigint, key bigint, neighbour_id bigint, cosine double"
        )
    )
    rank_window = Window.partitionBy("query_id", "key").orderBy(
        desc("cosine"), "neighbour_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "cosine"
    )


class CollisionIndex:
    """An LSH index of unit vectors, sorted along each of many random projections."""

    def __init__(self, unit_vectors: np.ndarray, options: IndexOptions) -> None:
        num_projections = options.projections
        self.directions = np.random.default_rng(options.seed).normal(
            size=(num_projections, unit_vectors.shape[1])
        )
        self.rank_type = np.min_scalar_type(len(unit_vectors))
        self.values = np.empty((num_projections, len(unit_vectors)), np.float32)
        self.ranks = np.empty((num_projections, len(unit_vectors)), self.rank_type)
        for i, projected in enumerate(self.directions @ unit_vectors.T):
            order = projected.argsort()
            self.values[i], self.ranks[i, order] = projected[order], np.arange(
                len(unit_vectors)
            )
        # The collision count of a vector exactly at the search radius is binomially distributed.
        probability = erf(_HALF_WINDOW / sqrt(2))
        collision_dist = NormalDist(
            num_projections * probability,
            sqrt(num_projections * probability * (1 - probability)),
        )
        self.threshold = max(1, int(collision_dist.inv_cdf(1 - options.recall)))

    def windows(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return the start rank and size of the search window for each projection and query."""
        windows = np.empty((len(self.values), 2, len(queries)), self.rank_type)
        for i, centres in enumerate(self.directions @ queries.T):
            bounds = np.float32(
                [centres - _HALF_WINDOW * radii, centres + _HALF_WINDOW * radii]
            )
            start, end = np.searchsorted(self.values[i], bounds)
            windows[i] = start, end - start
        return windows

    def frequent(self, windows: np.ndarray) -> np.ndarray:
        """Return a query-by-vector mask of the pairs that meet the collision threshold."""
        shape = windows.shape[2], self.ranks.shape[1]
        counts = np.zeros(shape, np.min_scalar_type(len(self.ranks)))
        offsets = np.empty(shape, self.rank_type)
        in_window = np.empty(shape, bool)
        for ranks, (starts, sizes) in zip(self.ranks, windows[..., None], strict=True):
            # Ranks are unsigned, so those before the window wrap around and fail the size check.
            np.less(np.subtract(ranks, starts, out=offsets), sizes, out=in_window)
            counts += in_window.view(np.uint8)
        return counts >= self.threshold


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = to_column(vector_col)
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        to_column(id_col).isNotNull()
        & is_finite
        & exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        to_column(id_col).cast("long").alias("id"),
        vector.alias("vector"),
        size(vector).alias("dimensions"),
    )


def _unit_vectors(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(table.num_rows, -1)
    # Rescale by a power of two first (exact), so that squaring can't overflow or underflow.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, _MIN_RADIUS**2))


def _estimate_initial_radius(unit_vectors: np.ndarray, k: int) -> float:
    """Return the median distance to the kth neighbour over a sample of the shard's vectors."""
    sample = unit_vectors[:: ceil(len(unit_vectors) / _RADIUS_PROBES)]
    return np.median(
        _cosine_to_euclidean(
            np.sort(sample @ unit_vectors.T)[:, max(0, len(unit_vectors) - k - 1)]
        )
    )


def _search_tile(
    block: pa.Table,
    shard: pa.Table,
    k: int,
    options: IndexOptions,
    exclude_same_id: bool,
) -> pa.Table:
    """Find the top `k` vectors in one shard for each query in one block."""
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    vector_ids = shard["id"].to_numpy()
    top_indices = np.zeros((len(query_ids), k), np.int64)
    cosines = np.full((len(query_ids), k), -np.inf)
    if len(query_ids) and len(vector_ids):
        queries = _unit_vectors(block)
        unit_vectors = _unit_vectors(shard)
        index = CollisionIndex(unit_vectors, options)
        batch_size = max(1, _COUNTERS_PER_BATCH // len(vector_ids))
        pending = np.arange(len(queries))
        radii = np.full(len(queries), _estimate_initial_radius(unit_vectors, k))
        while len(pending):
            windows = index.windows(queries[pending], radii)
            for start in range(0, len(pending), batch_size):
                batch = pending[start : start + batch_size]
                candidate_mask = index.frequent(
                    windows[..., start : start + batch_size]
                )
                if exclude_same_id:
                    candidate_mask &= query_ids[batch, None] != vector_ids
                top_indices[batch], cosines[batch] = _rerank_candidates(
                    queries[batch], unit_vectors, candidate_mask, k
                )
            kth_distances = _cosine_to_euclidean(cosines[pending, -1])
            exceeds_radius = kth_distances > radii
            expanded_radii = np.where(
                radii < _DIAMETER, radii * _RADIUS_GROWTH_FACTOR, np.inf
            )
            pending = pending[exceeds_radius]
            radii = np.minimum(expanded_radii, kth_distances)[exceeds_radius]
    query_rows, ranks = np.nonzero(cosines > -np.inf)
    return pa.table(
        {
            "query_id": query_ids[query_rows],
            "key": block["key"].to_numpy()[query_rows],
            "neighbour_id": vector_ids[top_indices[query_rows, ranks]],
            "cosine": cosines[query_rows, ranks],
        }
    )


def _rerank_candidates(
    queries: np.ndarray, unit_vectors: np.ndarray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` candidate indices and exact cosines, padding cosines with -inf."""
    query_rows, vector_rows = np.divmod(
        np.flatnonzero(candidate_mask), len(unit_vectors)
    )
    scores = np.empty(len(query_rows))
    batch_size = max(1, _VALUES_PER_BATCH // unit_vectors.shape[1])
    for start in range(0, len(query_rows), batch_size):
        batch = slice(start, start + batch_size)
        # Sum row by row so that identical vectors get bit-identical cosines.
        scores[batch] = (
            (queries[query_rows[batch]] * unit_vectors[vector_rows[batch]])
            .sum(axis=1)
            .clip(-1, 1)
        )
    run_starts, counts = find_runs(query_rows)
    counts = np.minimum(counts, k)
    top_pairs = np.lexsort((-scores, query_rows))[concat_ranges(run_starts, counts)]
    top_indices = np.zeros((len(queries), k), np.int64)
    cosines = np.full((len(queries), k), -np.inf)
    output_indices = query_rows[top_pairs], concat_ranges(0, counts)
    top_indices[output_indices], cosines[output_indices] = (
        vector_rows[top_pairs],
        scores[top_pairs],
    )
    return top_indices, cosines
