"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and candidates are partitioned into blocks, and each task processes one block of each. The
product of their int8 codes approximates every distance to within the two vectors' quantisation
errors. Pairs that could still be in a query's top k are recomputed in double precision and pushed
onto its heap. The bounds always hold, so the result matches a brute-force search.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takerate.session import materialize

# Vector components per block. Short vectors count as MIN_VALUES_PER_ROW to cover per-row overhead.
BLOCK_VALUES = 1 << 21
MIN_VALUES_PER_ROW = 64
TILE_QUERIES = 256
TILE_CANDIDATES = 4096
# Added to each error bound, relative to the vector's norm, to cover floating-point cancellation.
FLOAT_TOLERANCE = 1e-6


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates by Euclidean distance, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and the distance as ``score``. Ties go to the
    smaller ID. A query is compared with every candidate of the same dimension and a different ID.
    Rows are dropped if the ID is null or the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by ID, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _get_valid_vectors(queries)
    candidates = _get_valid_vectors(candidates)
    n_query_blocks = _count_blocks(queries, block_values)
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        _count_blocks(candidates, block_values), math.ceil(n_cores / n_query_blocks)
    )

    def assign_blocks(
        vectors: DataFrame,
        block_col: str,
        n_own_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ) -> DataFrame:
        return vectors.select(
            "*",
            F.size("embedding").alias("length"),
            F.lit(block_col == "query_block").alias("is_query"),
            F.pmod(F.hash("vec_id"), F.lit(n_own_blocks)).alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))).alias(
                other_block_col
            ),
        )

    def search(rows):
        return _search_block(rows, k)

    top_k_per_block = (
        assign_blocks(queries, "query_block", n_query_blocks, "block", n_blocks)
        .unionByName(
            assign_blocks(candidates, "block", n_blocks, "query_block", n_query_blocks)
        )
        .groupBy("length", "query_block", "block")
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = top_k_per_block.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are dropped.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_rows = rows.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    )
    return materialize(
        valid_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _count_blocks(vectors: DataFrame, block_values: int) -> int:
    values_per_row = F.greatest(F.size("embedding"), F.lit(MIN_VALUES_PER_ROW))
    return math.ceil(
        (vectors.agg(F.sum(values_per_row)).first()[0] or 1) / block_values
    )


class QuantizedVectors:
    """Vectors quantised to int8 codes, each with a scale factor and a quantisation error bound."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.scales = np.maximum(
            np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny
        )
        self.codes = np.rint(vectors / self.scales[:, None]).astype(np.int8)
        dequantized = self.codes * self.scales[:, None]
        self.squares = np.square(dequantized).sum(axis=1)
        self.errors = (
            np.linalg.norm(vectors - dequantized, axis=1)
            + FLOAT_TOLERANCE * self.squares**0.5
        )

    def distance_bounds(self, other: QuantizedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pairwise distance."""
        # BLAS has no integer matrix multiply, but floats represent these integer sums exactly.
        exact_dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        dot_products = (
            self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        )
        sq_distances = dot_products * (-2 * self.scales[:, None]) * other.scales
        sq_distances += self.squares[:, None] + other.squares
        distances = np.sqrt(np.maximum(sq_distances, 0))
        errors = self.errors[:, None] + other.errors
        return distances - errors, distances + errors


def _search_block(rows: pa.Table, k: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    is_query = rows["is_query"].to_numpy()
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )

    def build_tiles(indices: np.ndarray, tile_size: int) -> list[QuantizedVectors]:
        chunks = (
            indices[start : start + tile_size]
            for start in range(0, len(indices), tile_size)
        )
        return [QuantizedVectors(ids[chunk], vectors[chunk]) for chunk in chunks]

    # Ties go to the smaller ID, so keep only k + 1 copies of a vector (one may be the query itself).
    candidates = np.flatnonzero(~is_query)
    candidates = candidates[_count_prior_duplicates(vectors[candidates]) <= k]
    candidate_tiles = build_tiles(candidates, TILE_CANDIDATES)
    tile_results = [
        np.empty(0, [("query_id", np.int64), ("vec_id", np.int64), ("score", float)])
    ]
    for queries in build_tiles(np.flatnonzero(is_query), TILE_QUERIES):
        heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        for tile in candidate_tiles:
            _update_top_k_heaps(heaps, queries, tile, k)
        neighbours = [
            (query_id, -negated_id, -negated_score)
            for query_id, heap in zip(queries.ids.tolist(), heaps)
            for negated_score, negated_id in heap
        ]
        tile_results.append(np.array(neighbours, tile_results[0].dtype))
    result = np.concatenate(tile_results)
    return pa.table({name: result[name] for name in result.dtype.names})


def _update_top_k_heaps(
    heaps: list[list], queries: QuantizedVectors, tile: QuantizedVectors, k: int
) -> None:
    """Update each query's top-k heap in place with the candidates in ``tile``.

    Entries are negated ``(distance, id)`` pairs, so the root is the farthest neighbour kept so far.
    """
    lower_bounds, upper_bounds = queries.distance_bounds(tile)
    is_self_match = queries.ids[:, None] == tile.ids
    cutoffs = np.array([-heap[0][0] if len(heap) == k else np.inf for heap in heaps])
    if len(tile.ids) > k and np.isinf(cutoffs).any():
        upper_bounds[is_self_match] = np.inf
        cutoffs = np.minimum(
            cutoffs, np.partition(upper_bounds, k - 1, axis=1)[:, k - 1]
        )
    is_candidate = ~(lower_bounds > cutoffs[:, None]) & ~is_self_match

    for query_idx in np.flatnonzero(is_candidate.any(axis=1)):
        candidates, heap = np.flatnonzero(is_candidate[query_idx]), heaps[query_idx]
        distances = np.sqrt(
            np.square(tile.vectors[candidates] - queries.vectors[query_idx]).sum(axis=1)
        )
        top_k = np.argsort(distances, kind="stable")[:k]
        for distance, vec_id in zip(
            distances[top_k].tolist(), tile.ids[candidates[top_k]].tolist()
        ):
            push = heapq.heappush if len(heap) < k else heapq.heappushpop
            push(heap, (-distance, -vec_id))


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """For each row, count the earlier rows with an identical vector."""
    seen: dict[bytes, int] = {}
    duplicate_counts = np.empty(len(vectors), np.int64)
    for row, vector in enumerate(vectors):
        key = vector.tobytes()
        duplicate_counts[row] = seen[key] = seen.get(key, -1) + 1
    return duplicate_counts
