"""Shared utilities for maximum inner product search (MIPS).

These operate on ``(id, vector)`` rows. Vectors of different lengths are zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, size, sqrt

from tierline.llm.sampling import sample_bottom_k
from tierline.llm.tasks import get_positions_in_groups

# Maximum number of pairwise inner products that a task holds in memory at once.
MAX_PAIRS_PER_CHUNK = 1 << 20

# Limits on the k-means training sample: vectors per centroid and total scalar values.
SAMPLE_PER_CENTRE, MAX_SAMPLE_VALUES = 64, 1 << 24

_KMEANS_ITERATIONS = 8


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``(vec_id, embedding)`` as ``(id, vector)``, dropping rows with null ids or null or non-finite values."""
    vectors_df = df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    return vectors_df.filter(
        "id IS NOT NULL AND forall(vector, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the vector that sorts first."""
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` lowest ids for each distinct vector and add a one-based ``copy`` number.

    Identical vectors have equal scores and ties go to the lower id, so later copies cannot reach a query's
    top ``max_copies``. Spark also applies the group limit before the shuffle, so duplicates do not cause skew.
    """
    copy_number = row_number().over(Window.partitionBy("vector").orderBy("id"))
    return df.withColumn("copy", copy_number).filter(col("copy") <= max_copies)


def collect_hash_sample(
    df: DataFrame, sample_size: int, total_rows: int | None = None
) -> pa.Table:
    """Collect a hash-based sample of at most ``sample_size`` rows, counting ``df`` if ``total_rows`` is not given."""
    return sample_bottom_k(
        df, sample_size, total_rows or df.count(), "id", "vector"
    ).toArrow()


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width).astype(dtype)
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = values[
        get_positions_in_groups(lengths) < width
    ]
    return matrix


def iter_row_chunks(
    n_rows: int, pairs_per_row: int, max_pairs: int = MAX_PAIRS_PER_CHUNK
) -> Iterator[slice]:
    """Split ``n_rows`` rows, each forming ``pairs_per_row`` pairs, into slices of about ``max_pairs`` pairs."""
    chunk_size = max(1, max_pairs // max(pairs_per_row, 1))
    return (
        slice(start, min(start + chunk_size, n_rows))
        for start in range(0, n_rows, chunk_size)
    )


@dataclass(frozen=True)
class SphereTransform:
    """Reduces MIPS to nearest-neighbor search by mapping vectors onto a unit sphere with one extra dimension.

    Data vectors are divided by the maximum norm, ``radius``, and the extra coordinate brings them to unit
    length. Queries are normalized and their extra coordinate is zero (Bachrach et al., 2014).
    """

    width: int
    radius: float
    rows: int

    @classmethod
    def around(cls, df: DataFrame) -> SphereTransform:
        norm = sqrt(
            expr("aggregate(vector, 0d, (total, x) -> total + double(x) * double(x))")
        )
        width, radius, n_rows = df.agg(
            F.max(size("vector")), F.max(norm), count("*")
        ).first()
        return cls(width or 0, radius or 1.0, n_rows)

    def data_points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        scaled = as_matrix(vectors, self.width) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def query_points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Map queries onto the unit sphere. A zero vector stays at the origin, equidistant from all data points."""
        return np.pad(_normalize_rows(as_matrix(vectors, self.width)), ((0, 0), (0, 1)))

    def fit_centres(self, df: DataFrame, max_centroids: int) -> np.ndarray:
        """Run spherical k-means on a bounded sample to fit up to ``min(sqrt(rows), max_centroids)`` centroids."""
        k = min(math.isqrt(self.rows), max_centroids)
        sample = collect_hash_sample(
            df,
            min(k * SAMPLE_PER_CENTRE, MAX_SAMPLE_VALUES // (self.width + 1)),
            self.rows,
        )
        points = self.data_points(sample["vector"])
        if not len(points):
            return np.zeros((1, self.width + 1))
        centroids = points[:k]
        for _ in range(_KMEANS_ITERATIONS):
            assignments = find_nearest_centroids(points, centroids)
            sums = np.column_stack(
                [np.bincount(assignments, coordinate) for coordinate in points.T]
            )
            centroids = _normalize_rows(sums[np.bincount(assignments) > 0])
        return centroids


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (points[rows] @ centroids.T).argmax(axis=1)
            for rows in iter_row_chunks(len(points), len(centroids))
        ]
    )


class TopKAccumulator:
    """Tracks the top ``k`` candidates for each query. Ties go to the lower id, and self-matches are excluded."""

    def __init__(self, query_ids: np.ndarray, k: int, dtype: type) -> None:
        self._query_ids, self._k = query_ids, k
        self._vacant = -np.inf if dtype is np.float64 else np.iinfo(dtype).min
        self._scores = np.full((len(query_ids), k), self._vacant, dtype)
        self._ids = np.zeros((len(query_ids), k), np.int64)

    @property
    def bar(self) -> np.ndarray:
        """The minimum score a candidate needs to enter each query's top k."""
        return self._scores[:, -1]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top k with candidates given as parallel arrays of query indices, ids and scores."""
        non_self = np.flatnonzero(ids != self._query_ids[query_idx])
        affected, counts = np.unique(query_idx[non_self], return_counts=True)
        query_idx = np.append(np.repeat(affected, self._k), query_idx[non_self])
        ids = np.append(self._ids[affected], ids[non_self])
        scores = np.append(self._scores[affected], scores[non_self])
        # The sort is ascending, so each query's best candidate comes last.
        order = np.lexsort((~ids, scores, query_idx))
        top_k = order[np.cumsum(counts + self._k)[:, None] - 1 - np.arange(self._k)]
        self._ids[affected], self._scores[affected] = ids[top_k], scores[top_k]

    def compare_all(
        self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score every vector against every query by inner product and update the top k."""
        # Keep k + 1 candidates, since one of them may be a self-match.
        cutoff_idx = max(len(vectors) - self._k - 1, 0)
        for rows in iter_row_chunks(len(queries) if len(vectors) else 0, len(vectors)):
            scores = (queries[rows] @ vectors.T).astype(self._scores.dtype, copy=False)
            thresholds = np.maximum(
                np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx], self.bar[rows]
            )
            query_idx, vector_idx = np.nonzero(scores >= thresholds[:, None])
            self.offer(
                query_idx + rows.start, ids[vector_idx], scores[query_idx, vector_idx]
            )

    def table(self) -> pa.Table:
        is_filled = self._scores != self._vacant
        query_ids = np.repeat(self._query_ids, is_filled.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[is_filled],
                "score": self._scores[is_filled],
            }
        )


def merge_top_k(partial_df: DataFrame, k: int) -> DataFrame:
    """Merge per-task results into each query's top ``k``. Spark applies the limit before and after the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return partial_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
