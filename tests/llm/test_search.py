"""Tests for exact and approximate vector search against a brute-force reference."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.support import to_multiset, create_df
from tierline.llm.dimension_scan import (
    MAX_PRIMARY_COPIES,
    IvfIndex,
    Scan,
    ShardScan,
    compute_pruning_thresholds,
)
from tierline.llm.voronoi_join import Tiling, replicate_to_tiles, voronoi_top_k

SMALL_TILES = Tiling(queries=8, rows=100)
SMALL_TASKS = Scan(task_queries=16, task_rows=200)


def create_vectors_df(spark, rows, element_type="long"):
    df = create_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    return df.withColumns(
        dict.fromkeys(["id", "vector", "score", "cell", "list"], lit("other"))
    )


def brute_force_top_k(rows: list[tuple], k: int) -> Counter:
    neighbors = Counter()
    for query_id, query in (row for row in rows if row[0] % 10 == 0):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbors.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )
    return neighbors


def select_query_vectors(df):
    return df.filter("vec_id % 10 = 0")


def test_exact_search_handles_ties_zero_vectors_and_skew(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (600, 6)) * rng.integers(1, 5, (600, 1))
    matrix[::3], matrix[:12] = matrix[20], 0
    rows = [*enumerate(matrix.tolist(), -40), (700, [9]), (710, [])]
    edge_case_rows = [
        rows[50],
        (700, [10, 1]),
        (None, [99] * 6),
        (720, None),
        (730, [99, None]),
    ]
    df = create_vectors_df(spark, rows + edge_case_rows)
    assert to_multiset(
        voronoi_top_k(select_query_vectors(df), df, 5, SMALL_TILES)
    ) == brute_force_top_k(rows, 5)


def test_clustered_vectors_are_replicated_only_to_relevant_groups(spark):
    rng = np.random.default_rng(2)
    matrix = 1000 * np.eye(12, dtype=int)[rng.integers(0, 12, 900)] + rng.integers(
        -5, 6, (900, 12)
    )
    rows = list(enumerate(matrix.tolist()))
    df = create_vectors_df(spark, rows)
    tiling = Tiling(queries=12, rows=100)
    assert to_multiset(
        voronoi_top_k(select_query_vectors(df), df, 5, tiling)
    ) == brute_force_top_k(rows, 5)
    _, queries_df, candidates_df = replicate_to_tiles(
        select_query_vectors(df), df, 5, tiling
    )
    assert (
        candidates_df.count()
        < 0.3 * len(rows) * queries_df.select("group", "block").distinct().count()
    )


def make_duplicate_vector_rows() -> list[tuple]:
    """Return 300 rows with the same vector and 30 rows with distinct vectors."""
    return [
        (vec_id, [5, 5] if vec_id % 11 else [vec_id % 7 + 1, -vec_id])
        for vec_id in range(330)
    ]


def test_duplicate_vectors_are_not_compared_pairwise(spark):
    df = create_vectors_df(spark, make_duplicate_vector_rows())
    assert to_multiset(
        voronoi_top_k(select_query_vectors(df), df, 12)
    ) == brute_force_top_k(make_duplicate_vector_rows(), 12)
    _, _, candidates_df = replicate_to_tiles(select_query_vectors(df), df, 12, Tiling())
    assert candidates_df.filter("vector = array(5L, 5L)").count() == 13


def test_excess_duplicates_are_indexed_and_returned_for_large_k(
    spark, tmp_path, either_join
):
    df = create_vectors_df(spark, make_duplicate_vector_rows(), "double")
    index = IvfIndex.build(df, str(tmp_path))
    assert to_multiset(index.rows, "is_late_copy") == {
        (False,): 30 + MAX_PRIMARY_COPIES,
        (True,): 300 - MAX_PRIMARY_COPIES,
    }
    for k in (MAX_PRIMARY_COPIES - 1, MAX_PRIMARY_COPIES):
        assert to_multiset(
            index.search(select_query_vectors(df), k, Scan(coverage=1))
        ) == brute_force_top_k(make_duplicate_vector_rows(), k)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(i * 5, [2**30 + 1, 2**30 + i, i % 3]) for i in range(6)]
    df = create_vectors_df(spark, rows)
    assert to_multiset(
        voronoi_top_k(select_query_vectors(df), df, 20)
    ) == brute_force_top_k(rows, 20)


def test_approximate_search_meets_recall_target_with_exact_scores(spark, tmp_path):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((1500, 48)) * rng.uniform(0.5, 2, (1500, 1))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    df = create_vectors_df(spark, rows, "double")
    IvfIndex.build(df, str(tmp_path))
    index = IvfIndex(spark, str(tmp_path))
    result_df = index.search(select_query_vectors(df), 10, SMALL_TASKS)
    neighbors = result_df.collect()

    assert index.rows.count() == 1500 and len(neighbors) == 150 * 10
    assert all(
        row.score == pytest.approx(matrix[row.query_id] @ matrix[row.vec_id], rel=1e-12)
        for row in neighbors
    )
    ground_truth = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force_top_k(rows, 10)
    }
    recall = len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbors}
    ) / len(ground_truth)
    assert recall >= 0.9
    assert index.recall(select_query_vectors(df), result_df, 10) == pytest.approx(
        recall, abs=0.02
    )


def test_returns_all_valid_vectors_when_k_exceeds_row_count(spark, tmp_path):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.5]),
        (2, [0.5, 4.0]),
        (3, [0.5, -4.0]),
        (10, [-1.0]),
        (11, [1.0, 0.0]),
    ]
    invalid_rows = [
        (20, [0.0, 0.0]),
        (30, None),
        (40, [1.0, None]),
        (50, [np.nan, 1.0]),
        (60, [np.inf, 1.0]),
        (70, []),
    ]
    df = create_vectors_df(
        spark, [*rows, *invalid_rows, rows[1], (None, [1.0, 1.0])], "float"
    )
    assert to_multiset(
        IvfIndex.build(df, str(tmp_path)).search(select_query_vectors(df), 20)
    ) == brute_force_top_k(rows, 20)


def test_most_candidates_are_pruned_before_last_block(spark, tmp_path):
    matrix = np.random.default_rng(4).standard_normal((2000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = IvfIndex.build(
        create_vectors_df(spark, list(enumerate(matrix.tolist())), "double"),
        str(tmp_path),
    )
    rows = index.rows.toArrow()
    queries = rows.slice(0, 30).append_column(
        "lists", pa.array([rows["list"].unique().to_pylist()] * 30)
    )
    scan = ShardScan(index._space, queries, 5, 0.005)
    scan.run(rows)
    assert scan.compared[0] == 30 * 2000
    assert scan.compared[-1] < 0.3 * scan.compared[0]


def test_pruning_error_rate_matches_significance_level():
    squares = np.random.default_rng(5).standard_normal((50_000, 48)) ** 2
    cumulative_fractions = np.cumsum(squares, axis=1)[:, [15, 31]] / squares.sum(
        axis=1, keepdims=True
    )
    assert (
        cumulative_fractions > compute_pruning_thresholds([16, 16, 16], 0.02)[:2]
    ).mean(axis=0) == pytest.approx(0.02, abs=0.003)


@pytest.mark.parametrize("empty_side", ["queries", "data"])
def test_empty_input_returns_no_rows(spark, tmp_path, empty_side):
    queries_df, data_df = (
        create_vectors_df(spark, [] if side == empty_side else [(1, [1, 2])])
        for side in ("queries", "data")
    )
    assert voronoi_top_k(queries_df, data_df, 3).isEmpty()
    assert IvfIndex.build(data_df, str(tmp_path)).search(queries_df, 3).isEmpty()
