from __future__ import annotations

import uuid
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import to_multiset, create_df
from tierline import Versioning
from tierline.operators.merge import apply_changes
from tierline.plans import gold
from tierline.plans.summaries import MONTHLY_BOOKINGS, MONTHLY_STAYS
from tierline.sources.partitioning import partition_by_year_month

BOOKINGS_SCHEMA = "booking_id bigint, created_at timestamp, total_amount double"
VERSIONING = Versioning(("booking_id",), ("position",), deleted="gone")


def month_to_timestamp(month: int | None) -> datetime | None:
    return month and datetime(2024, month, 1, tzinfo=timezone.utc)


def create_bookings_df(spark, *rows):
    return create_df(
        spark,
        BOOKINGS_SCHEMA,
        [
            (booking_id, month_to_timestamp(month), amount)
            for booking_id, month, amount in rows
        ],
    )


@pytest.fixture
def source(lake):
    return lake.table(
        "silver", "bookings", MONTHLY_BOOKINGS.source_partitioning, change_feed=True
    )


@pytest.fixture
def target(lake):
    return lake.table("gold", "monthly", partition_by_year_month(), change_feed=True)


def test_null_ids_add_revenue_and_null_timestamps_are_excluded(spark, source, target):
    source.append(
        create_bookings_df(
            spark, (1, 1, 2.0), (None, 1, 7.0), (3, None, 5.0), (4, 2, None)
        )
    )
    totals_df = gold.refresh(MONTHLY_BOOKINGS, source, target).read()
    assert to_multiset(totals_df) == Counter([(2024, 1, 1, 9.0), (2024, 2, 1, None)])


def test_refresh_processes_all_commits_and_skips_unchanged_partitions(
    spark, source, target, either_join
):
    source.append(create_bookings_df(spark, (1, 1, 1.0), (2, 2, 1.0)))
    first_snapshot = gold.refresh(MONTHLY_BOOKINGS, source, target)
    source.append(create_bookings_df(spark, (3, 2, 1.0)))
    source.append(create_bookings_df(spark, (4, 3, 1.0)))
    scanned_files = []

    def spy_on_assign(df):
        scanned_files.extend(df.inputFiles())
        return MONTHLY_BOOKINGS.assign(df)

    second_snapshot = gold.refresh(
        replace(MONTHLY_BOOKINGS, assign=spy_on_assign), source, target
    )
    assert to_multiset(second_snapshot.read()) == Counter(
        [(2024, 1, 1, 1.0), (2024, 2, 2, 2.0), (2024, 3, 1, 1.0)]
    )
    assert scanned_files and not any("=202401" in path for path in scanned_files)
    assert second_snapshot.folders_in({202401}) == first_snapshot.folders_in({202401})
    assert to_multiset(
        second_snapshot.changes(since=1), "month", "total_count", "_change_type"
    ) == Counter(
        [(2, 1, "update_preimage"), (2, 2, "update_postimage"), (3, 1, "insert")]
    )
    assert (
        gold.refresh(MONTHLY_BOOKINGS, source, target).version
        == second_snapshot.version
    )


def test_differently_partitioned_source_falls_back_to_full_scan(spark, lake, target):
    source = lake.table("silver", "by_id", "coalesce(booking_id, 0)")
    for booking_id in (1, 2):
        source.append(create_bookings_df(spark, (booking_id, 1, 1.0)))
        gold.refresh(MONTHLY_BOOKINGS, source, target)
    assert to_multiset(target.read()) == Counter([(2024, 1, 2, 2.0)])


def test_refresh_latest_commit_omits_months_changed_only_by_earlier_commits(
    spark, source, target
):
    source.append(create_bookings_df(spark, (1, 1, 1.0), (2, 2, 1.0)))
    source.append(create_bookings_df(spark, (3, 2, 1.0)))
    assert to_multiset(
        gold.refresh_latest_commit(MONTHLY_BOOKINGS, source, target).read()
    ) == Counter([(2024, 2, 2, 2.0)])


def test_refresh_includes_stays_starting_in_earlier_months(spark, lake, target):
    source = lake.table("silver", "stays", MONTHLY_STAYS.source_partitioning)
    schema = "check_in date, check_out date"
    check_in_dates = [date(2022, 12, 31), date(2023, 1, 31)]
    initial_stays = [
        (day, day + timedelta(nights))
        for day in check_in_dates
        for nights in (1, 2, 29, 30, 31, 400)
    ]
    for stays in (
        initial_stays,
        [(date(2023, 3, 9), date(2023, 3, 10))],
        [(date(2023, 1, 9), date(2023, 1, 10))],
    ):
        source.append(
            create_df(spark, schema, stays).selectExpr(
                "*", "1D * datediff(check_out, check_in) AS total_amount"
            )
        )
        gold.refresh(MONTHLY_STAYS, source, target)
    assert to_multiset(target.read()) == to_multiset(
        MONTHLY_STAYS.compute(source.read())
    )


@pytest.mark.parametrize("drop_empty", [False, True])
def test_drop_empty_controls_deletion_of_empty_months(
    spark, source, target, drop_empty
):
    summary = replace(MONTHLY_BOOKINGS, drop_empty=drop_empty)
    for position, month in enumerate((1, 2)):
        changes_df = create_bookings_df(spark, (1, month, 1.0)).selectExpr(
            "*", f"{position} AS position", "false AS gone"
        )
        apply_changes(
            source.create_if_missing(changes_df.schema), changes_df, VERSIONING
        )
        gold.refresh(summary, source, target)
    assert sorted(row.month for row in target.read().collect()) == (
        [2] if drop_empty else [1, 2]
    )
    assert (
        to_multiset(target.snapshot().changes(since=1), "month", "_change_type")[
            1, "delete"
        ]
        == drop_empty
    )


CHANGE_STRATEGY = st.tuples(
    st.integers(1, 4),
    st.none() | st.integers(1, 3),
    st.none() | st.integers(0, 9),
    st.booleans(),
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    changes=st.lists(
        st.tuples(CHANGE_STRATEGY, st.integers(0, 2)), min_size=8, max_size=20
    )
)
def test_incremental_refresh_matches_full_aggregation_for_any_batching(
    spark, lake, changes
):
    table_name = uuid.uuid4().hex
    summary = replace(MONTHLY_BOOKINGS, drop_empty=True).over_live_rows(VERSIONING)
    source = lake.table(
        "silver", table_name, summary.source_partitioning, change_feed=True
    )
    target = lake.table("gold", table_name)
    rows = [
        (n, booking_id, month_to_timestamp(month), *rest, batch)
        for n, ((booking_id, month, *rest), batch) in enumerate(changes)
    ]
    changes_df = create_df(
        spark, f"position int, {BOOKINGS_SCHEMA}, gone boolean, batch int", rows
    )
    for batch in range(3):
        apply_changes(
            source.create_if_missing(changes_df.schema),
            changes_df.filter(f"batch = {batch}"),
            VERSIONING,
        )
        gold.refresh(summary, source, target)
    assert to_multiset(target.read()) == to_multiset(
        summary.compute(VERSIONING.latest(changes_df))
    )
