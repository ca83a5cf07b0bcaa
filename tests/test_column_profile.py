"""Tests for task parallelism in column profiling."""

from __future__ import annotations

from tests.support import to_multiset, collect_plan_metrics
from tierline.operators import skew
from tierline.operators.quality import profile_columns


def test_profile_parallelism_scales_with_table_size_and_counts_are_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_BYTES", 4000, raising=False)
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    for num_rows in (100 * num_cores, 400 * num_cores):
        df = spark.range(num_rows).selectExpr(
            "0 AS batch",
            "id",
            "get(array(0D, -0D, 1.5D), int(id % 4)) AS amount",
            "'' AS note",
        )
        profile_df = profile_columns(df, "batch")
        assert to_multiset(profile_df) == {
            (0, "id", num_rows, 0, num_rows, 0.0, num_rows - 1.0): 1,
            (0, "amount", num_rows, num_rows // 4, 2, 0.0, 1.5): 1,
            (0, "note", num_rows, 0, 1, 0.0, 0.0): 1,
        }
        # Skip the first metric: it belongs to the final shuffle, which has one row per task and column.
        partition_counts.append(
            collect_plan_metrics(profile_df, "Exchange", "numPartitions")[1:]
        )
    assert partition_counts == [[num_cores] * 2, [4 * num_cores] * 2]
