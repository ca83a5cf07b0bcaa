"""An exact k-nearest-neighbour join of integer vectors by inner product.

Follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012), after
mapping the vectors to a sphere where inner products correspond to distances. Queries and data are
partitioned into the Voronoi cells of a set of pivots. Per-cell statistics bound the distance to the
k-th neighbour of any query in a cell, and the triangle inequality prunes the data for each group of cells.

Pruning depends on the distribution: it removes nearly all candidates for clustered data and none for
uniform high-dimensional data. The result is exact either way, and every task has a bounded size.
Among duplicate vectors, only those that can win the tie-break are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, row_number

from tierline.llm.tasks import with_arrow_udf_columns
from tierline.llm.vectors import (
    TopKAccumulator,
    SphereTransform,
    as_matrix,
    limit_duplicate_vectors,
    find_nearest_centroids,
    deduplicate_by_id,
    merge_top_k,
    filter_valid_vectors,
)
from tierline.runtime import materialize

# Loosens every bound so that rounding errors can only admit extra candidates, never prune a true neighbour.
_TOLERANCE = 1e-6

_TILE_KEYS = ("group", "block", "slice")


@dataclass(frozen=True)
class Tiling:
    """Task sizing: about ``queries`` queries by ``rows`` data rows. At most ``pivots`` squared bounds are broadcast."""

    queries: int = 4096
    rows: int = 4096
    pivots: int = 1024


def voronoi_top_k(
    query_df: DataFrame, data_df: DataFrame, k: int, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return, for each query, up to ``k`` rows of ``data_df`` with the largest inner product.

    Both inputs are ``(vec_id, embedding)`` rows with integer components. The result has ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the lower id, and a query never matches its own id.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the vector that sorts
    first. Shorter vectors are zero-padded. An empty input gives an empty result, and other columns
    are ignored. The job fails if a score could overflow 64 bits.
    """
    sphere, tiled_query_df, tiled_data_df = replicate_to_tiles(
        query_df, data_df, k, tiling
    )

    def compute_tile_top_k(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        top_k = TopKAccumulator(tile_queries["id"].to_numpy(), k, np.int64)
        query_matrix, data_matrix = _to_exact_matrices(
            tile_queries, tile_data, sphere.width
        )
        top_k.compare_all(query_matrix, tile_data["id"].to_numpy(), data_matrix)
        return top_k.table()

    tiles = tiled_query_df.groupBy(*_TILE_KEYS).cogroup(
        tiled_data_df.groupBy(*_TILE_KEYS)
    )
    return merge_top_k(
        tiles.applyInArrow(
            compute_tile_top_k, "query_id long, vec_id long, score long"
        ),
        k,
    )


def replicate_to_tiles(
    query_df: DataFrame, data_df: DataFrame, k: int, tiling: Tiling
) -> tuple[SphereTransform, DataFrame, DataFrame]:
    """Return the sphere transform, and the queries and candidate data rows replicated to each of their tiles."""
    spark = data_df.sparkSession
    query_df = filter_valid_vectors(query_df)
    data_df = filter_valid_vectors(data_df)
    sphere = SphereTransform.around(data_df)
    pivots = sphere.fit_centres(data_df, tiling.pivots)
    query_df = _assign_cells(deduplicate_by_id(query_df), sphere.query_points, pivots)

    # Keep k + 1 candidates, since the query itself may be one of its nearest neighbours.
    data_df = _assign_cells(
        limit_duplicate_vectors(deduplicate_by_id(data_df), k + 1).drop("copy"),
        sphere.data_points,
        pivots,
    )
    cell_stats = _CellStats.summarise(query_df, data_df, pivots, k + 1)
    memberships_df, routes_df = (
        broadcast(spark.createDataFrame(table)) for table in cell_stats.plan(tiling)
    )
    tiled_query_df = query_df.join(memberships_df, "cell").selectExpr(
        "group",
        "pmod(xxhash64(id), blocks) AS block",
        "explode(sequence(0L, slices - 1)) AS slice",
        "id",
        "vector",
    )
    candidates_df = data_df.join(routes_df, "cell").filter("distance >= needed_from")
    tiled_data_df = candidates_df.selectExpr(
        "group",
        "explode(sequence(0L, blocks - 1)) AS block",
        "pmod(xxhash64(id), slices) AS slice",
        "id",
        "vector",
    )
    return sphere, tiled_query_df, tiled_data_df


def _assign_cells(
    vectors_df: DataFrame,
    to_points: Callable[[pa.Array], np.ndarray],
    pivots: np.ndarray,
) -> DataFrame:
    """Add each vector's ``cell`` and its ``distance`` from that cell's pivot."""

    def assign_batch(batch: pa.Array) -> Iterator[tuple]:
        points = to_points(batch)
        cells = find_nearest_centroids(points, pivots)
        yield cells, np.linalg.norm(points - pivots[cells], axis=1)

    return materialize(
        with_arrow_udf_columns(
            vectors_df, assign_batch, "cell long, distance double", "vector"
        )
    )


@dataclass(frozen=True)
class _CellStats:
    """Pairwise pivot distances (``gaps``) and, per cell, the count and radius of its queries and data rows.

    ``innermost`` holds each cell's smallest row-to-pivot distances, padded with infinity.
    """

    gaps: np.ndarray
    queries: np.ndarray
    query_radius: np.ndarray
    rows: np.ndarray
    row_radius: np.ndarray
    innermost: np.ndarray

    @classmethod
    def summarise(
        cls,
        query_df: DataFrame,
        data_df: DataFrame,
        pivots: np.ndarray,
        num_neighbours: int,
    ) -> _CellStats:
        def collect_counts_and_radii(
            vectors_df: DataFrame,
        ) -> tuple[np.ndarray, np.ndarray]:
            cells, *aggregates = _collect_as_numpy(
                vectors_df.groupBy("cell").agg(count("*"), F.max("distance"))
            )
            counts = np.zeros(len(pivots), np.int64)
            radii = np.zeros(len(pivots))
            counts[cells], radii[cells] = aggregates
            return counts, radii

        rank = (
            row_number()
            .over(Window.partitionBy("cell").orderBy("distance"))
            .alias("place")
        )
        cells, ranks, distances = _collect_as_numpy(
            data_df.select("cell", rank, "distance").filter(
                col("place") <= num_neighbours
            )
        )
        nearest_distances = np.full((len(pivots), num_neighbours), np.inf)
        nearest_distances[cells, ranks - 1] = distances
        squared_norms = (pivots**2).sum(axis=1)
        pivot_distances = np.sqrt(
            np.maximum(
                squared_norms[:, None] + squared_norms - 2 * pivots @ pivots.T, 0
            )
        )
        return cls(
            pivot_distances,
            *collect_counts_and_radii(query_df),
            *collect_counts_and_radii(data_df),
            nearest_distances,
        )

    def needed_from(self, cell: int) -> np.ndarray:
        """Return, per data cell, the row-to-pivot distance below which rows can be pruned for this cell's queries."""
        num_neighbours = self.innermost.shape[1]
        # Every query in the cell has at least ``num_neighbours`` rows within the search radius.
        upper_bounds = (
            self.query_radius[cell] + self.gaps[cell][:, None] + self.innermost
        )
        search_radius = np.partition(upper_bounds.ravel(), num_neighbours - 1)[
            num_neighbours - 1
        ]
        return self.gaps[cell] - self.query_radius[cell] - search_radius - _TOLERANCE

    def groups(self, max_queries: int) -> Iterator[np.ndarray]:
        """Group nearby cells, which share most candidates, up to ``max_queries``. A larger cell gets its own group."""
        remaining = np.flatnonzero(self.queries)
        while len(remaining):
            remaining = remaining[
                np.argsort(self.gaps[remaining[0], remaining], kind="stable")
            ]
            num_cells = max(
                1,
                np.searchsorted(
                    np.cumsum(self.queries[remaining]), max_queries, "right"
                ),
            )
            yield remaining[:num_cells]
            remaining = remaining[num_cells:][::-1]

    def plan(self, tiling: Tiling) -> tuple[pa.Table, pa.Table]:
        """Build the tables that route query cells and data cells to groups, both with block and slice counts."""
        groups = list(self.groups(tiling.queries))
        cell_to_group = np.full(len(self.gaps), -1)
        bounds = np.empty((len(groups), len(self.gaps)))
        for group_id, cells in enumerate(groups):
            cell_to_group[cells], bounds[group_id] = group_id, np.min(
                [self.needed_from(cell) for cell in cells], axis=0
            )
        is_candidate = (bounds <= self.row_radius) & (self.rows > 0)
        blocks = np.array(
            [-(-self.queries[cells].sum() // tiling.queries) for cells in groups],
            np.int64,
        )
        slices = np.maximum(-(-(is_candidate @ self.rows) // tiling.rows), 1)

        def build_routing_table(group_ids: np.ndarray, cells: np.ndarray) -> pa.Table:
            return pa.table(
                {
                    "group": group_ids,
                    "cell": cells,
                    "blocks": blocks[group_ids],
                    "slices": slices[group_ids],
                }
            )

        routes = build_routing_table(*np.nonzero(is_candidate)).append_column(
            "needed_from", pa.array(bounds[is_candidate])
        )
        return (
            build_routing_table(
                cell_to_group[cell_to_group >= 0], np.flatnonzero(cell_to_group >= 0)
            ),
            routes,
        )


def _collect_as_numpy(summary_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in summary_df.toArrow().columns]


def _to_exact_matrices(
    queries: pa.Table, data: pa.Table, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert both tables to matrices, using float64 (much faster to multiply) if all partial sums stay exact."""
    left, right = (
        as_matrix(table["vector"], dim, np.int64) for table in (queries, data)
    )
    score_bound = np.prod(
        [np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)]
    )
    if score_bound >= 2.0**63:
        raise OverflowError("inner products of these vectors may not fit 64 bits")
    return (
        (left.astype(np.float64), right.astype(np.float64))
        if score_bound < 2.0**52
        else (left, right)
    )
