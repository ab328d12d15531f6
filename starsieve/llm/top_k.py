"""Exact top-k inner product search using columnar branch and bound.

Queries and candidates are partitioned into tiles of bounded size, and each task searches one pair
of tiles. It stores the candidates by dimension and accumulates scores one block of dimensions at a
time. By the Cauchy-Schwarz inequality, the remaining dimensions contribute at most the product of
the two remaining norms. Pairs that cannot reach their query's current k-th best score are pruned,
and the rest are compacted so that later blocks process only those pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.sources.folders import stage_table

TILE_VALUES = 1 << 22
DIMENSION_BLOCKS = 8
QUERIES_PER_PASS = 256
CANDIDATES_PER_STRIP = 1_024
# While more than this fraction of pairs is active, a dense matrix product is cheaper than a sparse pair list.
COMPACT_BELOW = 1 / 16
# Prevents a floating-point upper bound from falling below the exact bound.
ROUNDING_TOLERANCE = 1e-9


def quantize(vector: str | Column, scale: int = 1024) -> Column:
    """Return floor(scale * x) for each component, or null if any component is null or not finite."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class ColumnarVectors:
    """Vectors in columnar layout: one row per dimension, plus the suffix norm starting at each block."""

    ids: np.ndarray
    values: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, tile: pa.Table, block_width: int, dtype: type) -> ColumnarVectors:
        vectors = tile["vector"].combine_chunks()
        matrix = np.zeros((len(tile), DIMENSION_BLOCKS * block_width), dtype)
        matrix[
            np.arange(matrix.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten()
        values = np.ascontiguousarray(matrix.T).reshape(
            DIMENSION_BLOCKS, block_width, len(tile)
        )
        squared_norms = np.square(values, dtype=np.float64).sum(axis=1)
        return cls(
            tile["id"].to_numpy(),
            values,
            np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]),
        )

    def strips(self, size: int) -> list[ColumnarVectors]:
        slices = (slice(start, start + size) for start in range(0, len(self.ids), size))
        return [
            ColumnarVectors(self.ids[s], self.values[..., s], self.remaining[:, s])
            for s in slices
        ]


def score_with_pruning(
    queries: ColumnarVectors, candidates: ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and full score of each pair not pruned by its query's threshold."""
    thresholds = (
        thresholds
        - ROUNDING_TOLERANCE * queries.remaining[0] * candidates.remaining[0].max()
    )
    scores = np.zeros((len(queries.ids), len(candidates.ids)), queries.values.dtype)
    is_active = queries.ids[:, None] != candidates.ids
    block = 0
    while (
        block < DIMENSION_BLOCKS - 1
        and np.count_nonzero(is_active) > COMPACT_BELOW * is_active.size
    ):
        scores += queries.values[block].T @ candidates.values[block]
        block += 1
        is_active &= (
            scores + np.outer(queries.remaining[block], candidates.remaining[block])
            >= thresholds[:, None]
        )

    query_idx, candidate_idx = np.nonzero(is_active)
    scores = scores[is_active]
    for block in range(block, DIMENSION_BLOCKS):
        is_active = (
            scores
            + queries.remaining[block, query_idx]
            * candidates.remaining[block, candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        products = queries.values[block].take(query_idx, axis=1) * candidates.values[
            block
        ].take(candidate_idx, axis=1)
        scores = scores[is_active] + products.sum(axis=0)
    is_active = scores >= thresholds[query_idx]
    return (
        query_idx[is_active],
        candidate_idx[is_active],
        scores[is_active].astype(np.int64),
    )


def _local_top_k(
    queries: ColumnarVectors, candidates: ColumnarVectors, k: int
) -> pa.Table:
    """Return the top k candidates per query. Each batch of candidates tightens the thresholds for the next."""
    thresholds = np.full(len(queries.ids), -np.inf)
    top_k = np.zeros((3, 0), np.int64)
    for batch in candidates.strips(CANDIDATES_PER_STRIP):
        query_idx, candidate_idx, scores = score_with_pruning(
            queries, batch, thresholds
        )
        top_k = np.concatenate(
            [top_k, [query_idx, batch.ids[candidate_idx], scores]], axis=1
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    return vectors.where(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))


def _vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, max_dim, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()
    return count, max_dim or 1, max_norm or 0.0


def _replicate_across_tiles(
    vectors: DataFrame,
    tile_col: str,
    n_tiles: int,
    other_tile_col: str,
    n_other_tiles: int,
):
    """Hash each vector to a tile, replicate it for every tile on the other side, and group by tile pair."""
    tile = (
        F.pmod(F.xxhash64("id", "vector"), F.lit(n_tiles)).cast("int").alias(tile_col)
    )
    other_tile = F.explode(F.sequence(F.lit(0), F.lit(n_other_tiles - 1))).alias(
        other_tile_col
    )
    return vectors.select("id", "vector", tile, other_tile).groupBy(
        "query_tile", "candidate_tile"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank`, `vec_id` and `score`, for integer vectors.

    Ties are broken by the smaller id, and a query never matches its own id. Rows with a null id,
    vector or component are ignored. Shorter vectors, including empty ones, are zero-padded.
    Duplicate candidates are ranked separately; queries are deduplicated by id, keeping the
    lexicographically greatest vector. Raises ValueError if a score could overflow 64 bits.
    """
    query_vectors = stage_table(
        _select_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    candidate_vectors = _select_valid_vectors(candidates, id_col, vector_col)
    (query_count, query_dim, query_norm), (
        candidate_count,
        candidate_dim,
        candidate_norm,
    ) = _vector_stats(query_vectors), _vector_stats(candidate_vectors)
    if query_norm * candidate_norm >= 2**63:
        raise ValueError(
            "the vectors are so large that a score could overflow; quantize them more coarsely"
        )
    # Doubles multiply faster, and are exact as long as no sum reaches 2 ** 53.
    dtype = np.float64 if query_norm * candidate_norm < 2**52 else np.int64
    block_width = math.ceil(max(query_dim, candidate_dim) / DIMENSION_BLOCKS)

    def search_tile_pair(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        left, right = (
            ColumnarVectors.of(tile, block_width, dtype)
            for tile in (query_tile, candidate_tile)
        )
        return pa.concat_tables(
            _local_top_k(batch, right, k)
            for batch in left.strips(QUERIES_PER_PASS) or [left]
        )

    rows_per_tile = max(1, tile_values // (block_width * DIMENSION_BLOCKS))
    n_query_tiles = max(1, math.ceil(query_count / rows_per_tile))
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_candidate_tiles = max(
        math.ceil(candidate_count / rows_per_tile),
        math.ceil(parallelism / n_query_tiles),
    )
    top_k_per_tile = (
        _replicate_across_tiles(
            query_vectors,
            "query_tile",
            n_query_tiles,
            "candidate_tile",
            n_candidate_tiles,
        )
        .cogroup(
            _replicate_across_tiles(
                candidate_vectors,
                "candidate_tile",
                n_candidate_tiles,
                "query_tile",
                n_query_tiles,
            )
        )
        .applyInArrow(search_tile_pair, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return top_k_per_tile.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)
