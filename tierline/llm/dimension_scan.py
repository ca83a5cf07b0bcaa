"""Approximate maximum inner product search on an inverted file (IVF) index, with blockwise distance pruning.

Based on Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and
Efficient Distance Comparison Operations" (2023). After a random rotation, the first ``d`` of ``D``
dimensions account for a Beta(d / 2, (D - d) / 2) fraction of any squared distance. After each block of
dimensions, a hypothesis test prunes candidates whose partial distance makes them unlikely to be as
close as the query's current k-th neighbour. The rest are scored exactly on the original vectors.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, broadcast, ceil, col, explode, expr

from tierline.llm.tasks import (
    to_list_array,
    map_batches,
    matrix_rows,
    sizes_to_offsets,
    get_positions_in_groups,
    with_arrow_udf_columns,
)
from tierline.llm.vectors import (
    MAX_PAIRS_PER_CHUNK,
    TopKAccumulator,
    SphereTransform,
    as_matrix,
    limit_duplicate_vectors,
    collect_hash_sample,
    find_nearest_centroids,
    deduplicate_by_id,
    merge_top_k,
    iter_row_chunks,
    filter_valid_vectors,
)
from tierline.operators.skew import join_dimension
from tierline.runtime import materialize
from tierline.sources.files import HadoopFileSystem, escape_glob

_RESULT_SCHEMA = "query_id long, vec_id long, score double"

# Allows for float32 rounding error in squared distances so that ties are not pruned.
_TOLERANCE = 1e-5

# Duplicates of a vector beyond this count always lose ties. They are indexed, but only scanned if k is at least this.
MAX_PRIMARY_COPIES = 128


@dataclass(frozen=True)
class Scan:
    """Search parameters.

    The probe count is tuned to cover a ``coverage`` fraction of the true neighbours of ``trial_queries`` sampled
    queries. Each test wrongly prunes a neighbour with probability at most ``significance``. A task handles
    about ``task_queries`` queries and ``task_rows`` rows, so a hot list is split across many tasks.
    """

    coverage: float = 0.97
    trial_queries: int = 256
    significance: float = 0.005
    task_queries: int = 4096
    task_rows: int = 4096


@dataclass(frozen=True)
class _IvfModel:
    """The sphere transform, random rotation, list centroids and block count of an IVF index."""

    sphere: SphereTransform
    rotation: np.ndarray
    centres: np.ndarray
    block_count: int

    def blocks(self, points: np.ndarray) -> list[np.ndarray]:
        parts = np.array_split(points @ self.rotation, self.block_count, axis=1)
        return [np.ascontiguousarray(part, np.float32) for part in parts]

    def lists_by_nearness(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.argsort(
            -self.sphere.query_points(vectors) @ self.centres.T, axis=1, kind="stable"
        )


class IvfIndex:
    """A Parquet-backed IVF index storing each original vector, its list id and one column per rotated block."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Load an index written by ``build``."""
        metadata = np.load(
            io.BytesIO(HadoopFileSystem(spark, path).read_bytes(f"{path}/space.npz"))
        )
        width, radius, row_count = metadata["sphere"].tolist()
        sphere = SphereTransform(int(width), radius, int(row_count))
        self._space = _IvfModel(
            sphere, metadata["rotation"], metadata["centres"], int(metadata["blocks"])
        )
        self.rows = spark.read.parquet(f"{escape_glob(path)}/rows")

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        block_width: int = 16,
        max_lists: int = 4096,
        seed: int = 0,
    ) -> IvfIndex:
        """Build an index of ``(vec_id, embedding)`` rows in a new directory at ``path``.

        Only centroid training uses a sample, of at most ``vectors.SAMPLE_PER_CENTRE`` rows per list.
        Rows are dropped if the id is null or the vector is null, zero or contains null or non-finite values.
        For duplicate ids, the vector that sorts first is kept. Other columns are ignored.
        """
        valid_df = _filter_searchable_vectors(vectors)
        sphere = SphereTransform.around(valid_df)
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((sphere.width + 1,) * 2)
        )
        model = _IvfModel(
            sphere,
            rotation,
            sphere.fit_centres(valid_df, max_lists),
            max(sphere.width // block_width, 1),
        )

        def encode(batch: pa.Array) -> Iterator[tuple]:
            points = sphere.data_points(batch)
            yield find_nearest_centroids(points, model.centres), *map(
                matrix_rows, model.blocks(points)
            )

        schema = ", ".join(
            [
                "list long",
                *(
                    f"block_{block_idx} array<float>"
                    for block_idx in range(model.block_count)
                ),
            ]
        )
        with_arrow_udf_columns(
            _flag_excess_duplicates(deduplicate_by_id(valid_df)),
            encode,
            schema,
            "vector",
        ).write.parquet(f"{path}/rows")
        buffer = io.BytesIO()
        np.savez(
            buffer,
            sphere=astuple(sphere),
            rotation=rotation,
            centres=model.centres,
            blocks=model.block_count,
        )
        HadoopFileSystem(valid_df.sparkSession, path).write_bytes(
            f"{path}/space.npz", buffer.getvalue()
        )
        return cls(valid_df.sparkSession, path)

    def search(self, queries: DataFrame, k: int, config: Scan = Scan()) -> DataFrame:
        """Return up to ``k`` approximate neighbours by inner product for each ``(vec_id, embedding)`` query.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the
        lower id, and a query never matches its own id. Queries are filtered by the same rules as indexed rows.
        """
        model = self._space
        queries = _filter_searchable_vectors(queries)
        candidates = (
            self.rows.filter("NOT is_late_copy")
            if k < MAX_PRIMARY_COPIES
            else self.rows
        )
        list_counts = candidates.groupBy("list").count().toArrow()
        list_sizes = np.zeros(len(model.centres), np.int64)
        list_sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
        routed_df = _route_queries(
            deduplicate_by_id(queries),
            model,
            list_sizes,
            self._probes(queries, k, config),
            k,
            config.task_rows,
        )
        query_df = (
            materialize(routed_df).withColumn("shard", explode("shards")).drop("shards")
        )

        # Concatenate the lists and split them into shards. A row's offset within its list is a hash of its id.
        layout = pa.table(
            {
                "list": np.arange(len(list_sizes)),
                "start": sizes_to_offsets(list_sizes)[:-1],
                "size": list_sizes,
            }
        )
        with_layout = candidates.join(
            broadcast(queries.sparkSession.createDataFrame(layout)), "list"
        )
        index_df = with_layout.withColumn(
            "shard", expr(f"(start + pmod(xxhash64(id), size)) DIV {config.task_rows}")
        )
        salt_counts = materialize(
            query_df.groupBy("shard").agg(
                ceil(F.count("*") / config.task_queries).alias("parts")
            )
        )
        query_df = query_df.join(salt_counts, "shard").withColumn(
            "part", expr("pmod(xxhash64(id), parts)")
        )
        index_df = index_df.join(salt_counts, "shard").withColumn(
            "part", expr("explode(sequence(0L, parts - 1))")
        )

        def scan_shard(shard_queries: pa.Table, shard_rows: pa.Table) -> pa.Table:
            return ShardScan(model, shard_queries, k, config.significance).run(
                shard_rows
            )

        grouped = [
            df.drop("parts", "start", "size").groupBy("shard", "part")
            for df in (query_df, index_df)
        ]
        return merge_top_k(
            grouped[0].cogroup(grouped[1]).applyInArrow(scan_shard, _RESULT_SCHEMA), k
        )

    def recall(
        self, queries: DataFrame, results: DataFrame, k: int, sample_size: int = 1024
    ) -> float:
        """Estimate recall@k of ``results`` against a brute-force search for ``sample_size`` queries."""
        ground_truth = materialize(
            self._brute_force(
                collect_hash_sample(_filter_searchable_vectors(queries), sample_size), k
            )
        )
        hits = results.join(
            broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
        ).count()
        return hits / total if (total := ground_truth.count()) else 1.0

    def _brute_force(self, sample: pa.Table, k: int) -> DataFrame:
        width = self._space.sphere.width
        query_ids, first_indices = np.unique(sample["id"].to_numpy(), return_index=True)
        query_matrix = as_matrix(sample["vector"], width)[first_indices]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopKAccumulator(query_ids, k, np.float64)
            for batch in batches:
                top_k.compare_all(
                    query_matrix,
                    batch["id"].to_numpy(),
                    as_matrix(batch["vector"], width),
                )
            yield from top_k.table().to_batches()

        return merge_top_k(
            map_batches(
                self.rows.select("id", "vector"), score_batches, _RESULT_SCHEMA
            ),
            k,
        )

    def _probes(self, queries: DataFrame, k: int, config: Scan) -> int:
        """Estimate how many lists to probe to reach the target coverage, using brute force as ground truth."""
        sample = collect_hash_sample(queries, config.trial_queries).sort_by("id")
        ground_truth = self._brute_force(sample, k).selectExpr(
            "query_id", "vec_id AS id"
        )
        neighbour_lists = (
            self.rows.join(broadcast(ground_truth), "id")
            .select("query_id", "list")
            .toArrow()
        )
        if not neighbour_lists.num_rows:
            return 1
        list_ranks = np.argsort(self._space.lists_by_nearness(sample["vector"]), axis=1)
        query_idx = np.searchsorted(
            sample["id"].to_numpy(), neighbour_lists["query_id"].to_numpy()
        )
        return (
            math.ceil(
                np.quantile(
                    list_ranks[query_idx, neighbour_lists["list"].to_numpy()],
                    config.coverage,
                )
            )
            + 1
        )


def _filter_searchable_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(df).filter("exists(vector, x -> x != 0)")


def _flag_excess_duplicates(vectors: DataFrame) -> DataFrame:
    """Add ``is_late_copy``, true if at least ``MAX_PRIMARY_COPIES`` rows with lower ids have the same vector."""
    last_primary = limit_duplicate_vectors(vectors, MAX_PRIMARY_COPIES).filter(
        col("copy") == MAX_PRIMARY_COPIES
    )
    joined_df = join_dimension(
        vectors,
        materialize(last_primary.selectExpr("vector", "id AS last_leading")),
        ["vector"],
    )
    return joined_df.selectExpr(
        "id", "vector", "(id > last_leading) IS TRUE AS is_late_copy"
    )


def _route_queries(
    queries: DataFrame,
    model: _IvfModel,
    list_sizes: np.ndarray,
    num_probes: int,
    k: int,
    rows_per_shard: int,
) -> DataFrame:
    """Add the ``lists`` that each query probes and the ``shards`` that contain them."""
    list_offsets = sizes_to_offsets(list_sizes)
    first_shard = list_offsets[:-1] // rows_per_shard
    shard_count = np.where(
        list_sizes > 0, (list_offsets[1:] - 1) // rows_per_shard - first_shard + 1, 0
    )

    def route(batch: pa.Array) -> Iterator[tuple]:
        for chunk in iter_row_chunks(len(batch), len(list_sizes)):
            probe_order = model.lists_by_nearness(batch[chunk])
            # Probe extra lists as needed to cover k rows, excluding the query's own row.
            rows_before = (
                np.cumsum(list_sizes[probe_order], axis=1) - list_sizes[probe_order]
            )
            is_probed = (np.arange(len(list_sizes)) < num_probes) | (rows_before <= k)
            list_ids = probe_order[is_probed]
            offsets = sizes_to_offsets(is_probed.sum(axis=1))
            shard_ids = np.repeat(
                first_shard[list_ids], shard_count[list_ids]
            ) + get_positions_in_groups(shard_count[list_ids])
            yield to_list_array(list_ids.astype(np.int32), offsets), to_list_array(
                shard_ids, sizes_to_offsets(shard_count[list_ids])[offsets]
            )

    routed_df = with_arrow_udf_columns(
        queries, route, "lists array<int>, shards array<long>", "vector"
    )
    return routed_df.withColumn("shards", array_distinct("shards"))


def compute_pruning_thresholds(
    block_widths: list[int], significance: float
) -> np.ndarray:
    """Return, per block, the cumulative fraction of squared distance exceeded with probability ``significance``."""
    fractions = np.linspace(0, 1, 4097)[1:-1]
    thresholds = np.ones(len(block_widths))
    for block_idx, scanned_dims in enumerate(np.cumsum(block_widths[:-1])):
        log_density = (scanned_dims / 2 - 1) * np.log(fractions) + (
            (sum(block_widths) - scanned_dims) / 2 - 1
        ) * np.log1p(-fractions)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds[block_idx] = fractions[
            np.searchsorted(cumulative_mass, (1 - significance) * cumulative_mass[-1])
        ]
    return thresholds


class ShardScan:
    """Searches one shard for a batch of queries. ``compared`` counts the pairs evaluated at each block."""

    def __init__(
        self, model: _IvfModel, queries: pa.Table, k: int, significance: float
    ) -> None:
        self._space = model
        self._probed = queries["lists"].combine_chunks()
        self._vectors = as_matrix(queries["vector"], model.sphere.width)
        self._scales = np.linalg.norm(self._vectors, axis=1) * model.sphere.radius
        self._blocks = model.blocks(model.sphere.query_points(queries["vector"]))
        self._limits = compute_pruning_thresholds(
            [block.shape[1] for block in self._blocks], significance
        )
        self._leaders = TopKAccumulator(queries["id"].to_numpy(), k, np.float64)
        self.compared = np.zeros(model.block_count, np.int64)

    def run(self, rows: pa.Table) -> pa.Table:
        probed_lists = self._probed.flatten().to_numpy()
        probing_queries = pc.list_parent_indices(self._probed).to_numpy()
        rows = rows.sort_by([("list", "ascending"), ("id", "ascending")])
        for list_id, start, count in zip(
            *np.unique(rows["list"].to_numpy(), return_index=True, return_counts=True)
        ):
            self._scan_list(
                probing_queries[probed_lists == list_id], rows.slice(start, count)
            )
        return self._leaders.table()

    def _scan_list(self, probing_queries: np.ndarray, rows: pa.Table) -> None:
        ids = rows["id"].to_numpy()
        vectors = as_matrix(rows["vector"], self._space.sphere.width)
        blocks = [
            as_matrix(rows[f"block_{n}"], query_block.shape[1], np.float32)
            for n, query_block in enumerate(self._blocks)
        ]
        for chunk in iter_row_chunks(
            len(probing_queries), vectors.size, 2 * MAX_PAIRS_PER_CHUNK
        ):
            query_idx, row_idx = self._survivors(probing_queries[chunk], blocks)
            self._leaders.offer(
                query_idx,
                ids[row_idx],
                (self._vectors[query_idx] * vectors[row_idx]).sum(axis=1),
            )

    def _survivors(
        self, queries: np.ndarray, blocks: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs that pass the pruning test at every block."""
        # Squared distance on the sphere from each query to its current k-th neighbour.
        kth_sq_dist = 2 - 2 * self._leaders.bar / self._scales
        query_block = self._blocks[0][queries]
        partial_sq_dist = (
            (query_block**2).sum(axis=1)[:, None]
            + (blocks[0] ** 2).sum(axis=1)
            - 2 * query_block @ blocks[0].T
        )
        self.compared[0] += partial_sq_dist.size
        query_idx, row_idx = np.nonzero(
            partial_sq_dist <= kth_sq_dist[queries, None] * self._limits[0] + _TOLERANCE
        )
        partial_sq_dist = partial_sq_dist[query_idx, row_idx]
        query_idx = queries[query_idx]
        for block_idx in range(1, len(blocks)):
            self.compared[block_idx] += len(row_idx)
            diffs = self._blocks[block_idx].take(query_idx, axis=0) - blocks[
                block_idx
            ].take(row_idx, axis=0)
            partial_sq_dist += np.einsum("ij,ij->i", diffs, diffs)
            passed = np.flatnonzero(
                partial_sq_dist
                <= kth_sq_dist[query_idx] * self._limits[block_idx] + _TOLERANCE
            )
            partial_sq_dist = partial_sq_dist[passed]
            query_idx = query_idx[passed]
            row_idx = row_idx[passed]
        return query_idx, row_idx
