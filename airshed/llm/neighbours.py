"""Exact top-k nearest neighbour search by inner product, using a block matrix join with int8 pruning.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is a *tile* processed by one task.
Multiplying the int8-quantised vectors estimates every score within a proven error bound. Pairs whose upper bound
cannot reach a query's top k are pruned, and the rest are rescored in double precision. Each query's per-tile top-k
lists are then merged with a heap. Pruning never drops a true neighbour, so recall is 1.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

# Maximum number of cells of a tile's score matrix held in memory at once.
_MAX_SCORE_CELLS = 2**19
# Up to this dimension, inner products of int8 codes stay below 2**24 and are exact in float32.
_MAX_EXACT_FLOAT32_DIM = 2**24 // 127**2
# Tolerance added to the bounds, relative to the vector norms, to cover float64 rounding error.
_ROUNDING_TOLERANCE = 1e-9

_TOP_K_DDL = "query_id long, query_hash long, scores array<double>, vec_ids array<long>"
_TOP_K_SCHEMA = pa.schema(
    dict(
        query_id=pa.int64(),
        query_hash=pa.int64(),
        scores=pa.list_(pa.float64()),
        vec_ids=pa.list_(pa.int64()),
    )
)


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_rows: int = 8_192
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Each query is compared with all
    candidates of the same dimension, excluding those with the same id. If there are fewer than ``k``, all are returned.
    Ties are broken by ascending id. Rows are dropped if the id is null, or the vector is null, empty, all zeros, or
    contains a null or non-finite component. Identical rows are deduplicated; rows with the same id but different
    embeddings are treated as separate vectors.

    Each task holds two blocks of about ``block_rows`` vectors. Each side is replicated once per block of the other, so
    larger blocks reduce shuffle volume. The block hash includes the id, so duplicate embeddings do not cause skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    n_query_blocks, n_candidate_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )

    def assign_block_id(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id", "vector_hash"), lit(n_blocks)).cast("int")

    def explode_block_ids(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def assign_tiles(
        df: DataFrame, is_query: bool, tile_row: Column, tile_col: Column
    ) -> DataFrame:
        return _prepare_vectors(df).select(
            "*",
            lit(is_query).alias("is_query"),
            tile_row.alias("i"),
            tile_col.alias("j"),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_k(batches, k)

    # Tiles are small but compute-intensive, so set the partition count explicitly instead of relying on AQE.
    n_tiles = n_query_blocks * n_candidate_blocks
    n_partitions = max(
        min(
            4 * n_tiles,
            int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
        n_tiles // 64,
    )
    top_k_df = (
        assign_tiles(
            queries,
            True,
            assign_block_id(n_query_blocks),
            explode_block_ids(n_candidate_blocks),
        )
        .unionByName(
            assign_tiles(
                candidates,
                False,
                explode_block_ids(n_query_blocks),
                assign_block_id(n_candidate_blocks),
            )
        )
        .repartition(n_partitions, "dimension", "i", "j")
        .groupBy("dimension", "i", "j")
        .applyInArrow(search_tile, _TOP_K_DDL)
        .repartition("query_id", "query_hash")
        .sortWithinPartitions("query_id", "query_hash")
        .mapInArrow(merge_top_k, _TOP_K_DDL)
    )
    neighbours_df = top_k_df.select(
        "query_id", posexplode(arrays_zip("vec_ids", "scores"))
    )
    return neighbours_df.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_ids AS vec_id", "col.scores AS score"
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid_df = (
        df.select(col("vec_id").cast("long"), "embedding")
        .dropna()
        .filter(is_finite & is_nonzero)
        .distinct()
    )
    return valid_df.select(
        "*",
        size("embedding").alias("dimension"),
        xxhash64("embedding").alias("vector_hash"),
    )


class Quantised(NamedTuple):
    """Vectors quantised to int8 ``codes`` with a per-vector ``scale``.

    ``norm`` is the norm of each dequantised vector, and ``error`` bounds the norm of its quantisation error.
    """

    codes: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantise each row of a float64 matrix. Rows must be non-zero."""
        scale = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scale[:, None]).astype(np.int8)
        dequantised = codes * scale[:, None]
        norm = np.linalg.norm(dequantised, axis=1)
        return cls(
            codes,
            scale,
            norm,
            np.linalg.norm(vectors - dequantised, axis=1) + _ROUNDING_TOLERANCE * norm,
        )

    def score_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each pair of original vectors."""
        # NumPy has no fast integer matmul, so multiply the codes in a float type that represents their sums exactly.
        exact_dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIM else np.float64
        )
        estimate = (
            (self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T)
            * self.scale[:, None]
            * other.scale
        )
        # By Cauchy-Schwarz, dot(a + e, b + f) is within |e||b| + (|a| + |e|)|f| of dot(a, b).
        error_bound = np.stack([self.error, self.norm + self.error], axis=1) @ np.stack(
            [other.norm, other.error]
        )
        return estimate - error_bound, estimate + error_bound


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return one row per query with its top ``k`` candidates in the tile, sorted by descending score."""
    vectors = (
        tile["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(tile), -1)
    )
    ids, hashes, is_query = (
        tile[name].to_numpy() for name in ("vec_id", "vector_hash", "is_query")
    )
    candidate_ids = ids[~is_query]
    candidates = vectors[~is_query]
    if not len(candidates):
        return _TOP_K_SCHEMA.empty_table()

    quantised_candidates = Quantised.of(candidates)
    top_k_rows = []
    for query_indices in map(
        list,
        batched(np.flatnonzero(is_query), max(_MAX_SCORE_CELLS // len(candidates), 1)),
    ):
        lower_bounds, upper_bounds = Quantised.of(vectors[query_indices]).score_bounds(
            quantised_candidates
        )
        is_self_match = ids[query_indices, None] == candidate_ids
        lower_bounds[is_self_match] = -np.inf
        kth_index = max(len(candidates) - k, 0)
        thresholds = np.partition(lower_bounds, kth_index, axis=1)[:, kth_index, None]
        for query_index, shortlist_mask in zip(
            query_indices, (upper_bounds >= thresholds) & ~is_self_match
        ):
            # Sum from left to right so that a pair's score is identical in any tile.
            scores = np.cumsum(
                candidates[shortlist_mask] * vectors[query_index], axis=1
            )[:, -1]
            shortlist_ids = candidate_ids[shortlist_mask]
            top_indices = np.lexsort((shortlist_ids, -scores))[:k]
            top_k_rows.append(
                (
                    ids[query_index],
                    hashes[query_index],
                    scores[top_indices],
                    shortlist_ids[top_indices],
                )
            )
    return pa.table(_to_top_k_batch(top_k_rows))


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge per-tile results into one row per query using a heap of size ``k``. Input must be sorted by query."""

    def merge_group(query_key: tuple, group: Iterator[tuple]) -> tuple:
        heap = []
        for _, _, scores, ids in group:
            for score, vec_id in zip(scores, ids):
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                elif (score, -vec_id) > heap[0]:
                    heapq.heapreplace(heap, (score, -vec_id))
                else:
                    break
        heap.sort(reverse=True)
        return (
            *query_key,
            [score for score, _ in heap],
            [-negated_id for _, negated_id in heap],
        )

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    merged_rows = (
        merge_group(query_key, group)
        for query_key, group in groupby(rows, key=lambda row: row[:2])
    )
    return map(_to_top_k_batch, batched(merged_rows, 1_024))


def _to_top_k_batch(lists: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(_TOP_K_SCHEMA.names, row)) for row in lists], _TOP_K_SCHEMA
    )
