"""Tests for broadcast sizes during a gold refresh."""

from __future__ import annotations

from tests.support import to_multiset, collect_plan_metrics, setting
from tierline.plans import gold
from tierline.sources.table import Snapshot

COUNT_SUMMARY = gold.Summary(
    "id bigint, count bigint",
    ("id",),
    lambda df: df,
    lambda df: df.groupBy("id").count(),
    drop_empty=True,
)


def test_changed_groups_over_threshold_are_not_broadcast_despite_small_files(
    spark, lake, monkeypatch
):
    source = lake.table("silver", "records")
    target = lake.table("gold", "counts")
    source.append(spark.range(8000))
    gold.refresh(COUNT_SUMMARY, source, target)
    source.append(spark.range(5000))
    original_replace = Snapshot.replace
    broadcast_row_counts = []

    def replace_with_metrics(self, folders, df, *args, **kwargs):
        broadcast_row_counts.extend(
            collect_plan_metrics(df, "BroadcastExchange", "numOutputRows")
        )
        return original_replace(self, folders, df, *args, **kwargs)

    monkeypatch.setattr(Snapshot, "replace", replace_with_metrics)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "64k"):
        gold.refresh(COUNT_SUMMARY, source, target)
    assert to_multiset(target.read(), "count") == {(1,): 3000, (2,): 5000}
    assert 0 < max(broadcast_row_counts) < 5000
