"""Tests for the size and accuracy of the bitmap filter used to find rows with changed keys."""

from __future__ import annotations

from tests.support import collect_plan_metrics
from tierline.operators.sieve import BitmapKeyFilter


def test_bitmap_filter_has_bounded_broadcast_size_and_no_false_negatives(spark):
    df = spark.range(-300_000, 300_000)
    key_filter = BitmapKeyFilter(spark.range(300_000), ["id"])
    (broadcast_row_count,) = collect_plan_metrics(
        key_filter.maybe(df), "BroadcastExchange", "numOutputRows"
    )
    assert broadcast_row_count <= 65_536
    unmatched_count, max_unmatched_id = (
        key_filter.others(df).selectExpr("count(*)", "max(id)").first()
    )
    assert unmatched_count > 297_000 and max_unmatched_id < 0
