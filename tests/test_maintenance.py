from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from tests.support import to_multiset, create_df
from tierline.errors import IncompleteSourceError
from tierline.functions.bookings import TOTALS_INPUT_COLUMNS
from tierline.plans import gold
from tierline.plans.maintenance import Retention, compact, erase, expire, unused_paths
from tierline.plans.summaries import MONTHLY_BOOKINGS

JANUARY, FEBRUARY, MARCH = (
    datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 2, 3)
)


@pytest.fixture
def layers(spark, lake):
    silver = lake.table(
        "silver", "bookings", MONTHLY_BOOKINGS.source_partitioning, change_feed=True
    )
    rows = [
        (1, 7, JANUARY),
        (2, 7, FEBRUARY),
        (3, None, FEBRUARY),
        (4, 8, MARCH),
        (5, 7, None),
    ]
    bookings_df = create_df(
        spark, "booking_id int, user_id int, created_at timestamp", rows
    )
    silver.append(bookings_df.withColumn("total_amount", lit(1.0)))
    monthly = lake.table("gold", "monthly")
    gold.refresh(MONTHLY_BOOKINGS, silver, monthly)
    return silver, monthly


def test_retention_keeps_rows_at_cutoff_or_with_null_timestamp(spark, lake):
    table = lake.table("bronze", "feed")
    cutoff = MARCH - timedelta(days=30)
    table.append(
        create_df(
            spark,
            "n int, at timestamp",
            [(1, cutoff - timedelta(microseconds=1)), (2, cutoff), (3, None)],
        )
    )
    snapshot = expire(table, Retention().expired("bronze", MARCH, "at"))
    assert to_multiset(snapshot.read(), "n") == Counter([(2,), (3,)])
    assert (
        expire(table, Retention().expired("bronze", MARCH, "at")).version
        == snapshot.version
    )


@pytest.mark.parametrize(
    ("days", "kept"), [(0, [3]), (1, [2, 3]), (29, [2, 3]), (30, [1, 2, 3])]
)
def test_gold_month_is_retained_until_its_last_day_expires(spark, days, kept):
    months_df = create_df(
        spark, "year int, month int", [(2023, 12), (2024, 1), (2024, 2), (2024, 3)]
    )
    assert [
        row.month
        for row in months_df.filter(
            ~Retention(gold_days=days).expired("gold", MARCH, "")
        ).collect()
    ] == kept


def test_expiring_silver_rows_leaves_gold_unchanged(layers):
    silver, monthly = layers
    totals_before = to_multiset(monthly.read())
    expire(silver, col("booking_id") < 3)
    assert (
        to_multiset(gold.refresh(MONTHLY_BOOKINGS, silver, monthly).read())
        == totals_before
    )


def create_late_booking_df(spark, created_at: datetime):
    return create_df(
        spark,
        "booking_id int, created_at timestamp, total_amount double",
        [(9, created_at, 0.5)],
    )


def test_months_with_expired_rows_keep_their_full_totals(spark, layers):
    silver, monthly = layers
    expire(silver, col("booking_id").isin(1, 3))
    silver.append(create_late_booking_df(spark, JANUARY))
    erasure_keys_df = create_df(spark, "booking_id int", [(2,)])
    with pytest.raises(AnalysisException, match="booking_id"):
        erase(silver, erasure_keys_df, MONTHLY_BOOKINGS, monthly, ["created_at"])
    erase(silver, erasure_keys_df, MONTHLY_BOOKINGS, monthly, TOTALS_INPUT_COLUMNS)
    assert to_multiset(monthly.read()) == Counter(
        [(2024, 1, 2, 1.5), (2024, 2, 1, 1.0), (2024, 3, 1, 1.0)]
    )


def test_non_additive_refresh_fails_only_for_months_with_expired_rows(spark, layers):
    (silver, monthly), summary = layers, replace(MONTHLY_BOOKINGS, additive=False)
    expire(silver, col("booking_id") == 1)
    silver.append(create_late_booking_df(spark, MARCH))
    refreshed = gold.refresh(summary, silver, monthly)
    assert to_multiset(refreshed.read().filter("month = 3")) == Counter(
        [(2024, 3, 2, 1.5)]
    )
    silver.append(create_late_booking_df(spark, JANUARY))
    with pytest.raises(IncompleteSourceError, match="202401"):
        gold.refresh(summary, silver, monthly)
    assert monthly.snapshot().version == refreshed.version


def test_erasure_propagates_to_gold_and_redacts_user_ids_in_change_feed(
    spark, layers, either_join
):
    silver, monthly = layers
    march_folders = silver.snapshot().folders_in({202403})
    closed_accounts_df = create_df(spark, "user_id int", [(7,), (7,), (None,)])
    snapshot = erase(
        silver, closed_accounts_df, MONTHLY_BOOKINGS, monthly, ["created_at"]
    )
    assert to_multiset(snapshot.read(), "booking_id") == Counter([(3,), (4,)])
    assert to_multiset(monthly.read()) == Counter(
        [(2024, 2, 1, 1.0), (2024, 3, 1, 1.0)]
    )
    assert to_multiset(snapshot.changes(since=1), "user_id", "_change_type") == Counter(
        {(None, "delete"): 3}
    )
    assert snapshot.folders_in({202403}) == march_folders


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, lake):
    table = lake.table("silver", "numbers", "id DIV 10")
    table.append(spark.range(15))
    before = table.append(spark.range(15, 20))
    after = compact(table)
    assert to_multiset(after.read()) == to_multiset(before.read())
    assert (len(after.folders), after.changes(since=2).count()) == (2, 0)
    assert unused_paths(table) == [
        f"{before.home}/{folder.path}" for folder in before.folders_in({1})
    ]
    assert unused_paths(table, keep_versions=2) == []
    assert compact(table).version == after.version
