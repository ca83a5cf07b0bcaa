"""Tests that a gold refresh either keeps totals correct or raises after retention, resets and erasure."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, lit

from tests.support import to_multiset, create_df, write_landing_file
from tierline import LayeredJob, Versioning
from tierline.errors import ChangeFeedUnavailableError, IncompleteSourceError
from tierline.functions.bookings import TOTALS_INPUT_COLUMNS
from tierline.operators.merge import get_expired_keys_table
from tierline.plans.maintenance import Retention, erase, expire
from tierline.plans.summaries import MONTHLY_BOOKINGS
from tierline.streaming.totals import keep_guest_sketches


@pytest.fixture
def job(lake) -> LayeredJob:
    return LayeredJob.in_lake(lake, "bookings", summary=MONTHLY_BOOKINGS)


def booking(
    booking_id: int, month: int, amount: float = 10.0, **extra_fields: object
) -> str:
    created_at = int(datetime(2024, month, 1, tzinfo=timezone.utc).timestamp())
    return json.dumps(
        {
            "booking_id": booking_id,
            "created_at": created_at,
            "total_amount": amount,
            **extra_fields,
        }
    )


def land_and_run_job(job: LayeredJob, *bookings: str) -> Counter:
    """Write any bookings to a landing file, run the job and return the gold (month, count, revenue) rows."""
    if bookings:
        write_landing_file(job.feed.path, f"{uuid.uuid4().hex}.json", *bookings)
    job.run()
    return to_multiset(job.gold.read().drop("year"))


def test_silver_rebuild_from_expired_bronze_preserves_totals(job):
    land_and_run_job(job, booking(1, 1), booking(2, 1), booking(3, 1))
    expire(job.bronze, col("booking_id") < 3)
    job.silver.drop()
    assert land_and_run_job(job) == {(1, 3, 30.0): 1}
    land_and_run_job(job, booking(4, 1))
    job.silver.drop()
    assert land_and_run_job(job, booking(5, 1), booking(6, 2)) == {
        (1, 5, 50.0): 1,
        (2, 1, 10.0): 1,
    }
    assert sorted(row.booking_id for row in job.silver.read().collect()) == [3, 4, 5, 6]


def test_rebuild_raises_if_rows_expired_before_gold_aggregation(job):
    totals_before = land_and_run_job(job, booking(1, 1))
    write_landing_file(job.feed.path, "late.json", booking(2, 1), booking(3, 1))
    job.ingest()
    expire(job.bronze, col("booking_id") == 2)
    job.silver.drop()
    with pytest.raises(IncompleteSourceError, match="drop bronze and silver"):
        job.run()
    assert to_multiset(job.gold.read().drop("year")) == totals_before
    job.bronze.drop()
    job.silver.drop()
    assert land_and_run_job(job) == {(1, 3, 30.0): 1}


def test_building_new_totals_from_expired_silver_raises(lake, job):
    land_and_run_job(job, booking(1, 1, user_id=7), booking(2, 1, user_id=8))
    expire(job.silver, col("booking_id") == 1)
    job.gold.drop()
    with pytest.raises(IncompleteSourceError):
        job.run()
    with pytest.raises(IncompleteSourceError):
        keep_guest_sketches(
            job.silver, lake.table("gold", "guests"), lake.checkpoint("guests")
        )


def test_expired_row_affects_only_its_own_month(spark, job):
    land_and_run_job(
        job,
        booking(1, 1, user_id=8),
        booking(2, 1, user_id=7),
        booking(3, 3, user_id=7),
    )
    expire(job.silver, col("booking_id") == 1)
    erase(
        job.silver,
        create_df(spark, "user_id int", [(7,)]),
        MONTHLY_BOOKINGS,
        job.gold,
        TOTALS_INPUT_COLUMNS,
    )
    assert land_and_run_job(job) == {(1, 1, 10.0): 1}


def test_late_row_does_not_recreate_expired_month(job):
    land_and_run_job(job, booking(1, 1), booking(2, 1), booking(3, 2))
    expire(job.silver, col("booking_id") < 3)
    expire(job.gold, col("month") == 1)
    assert land_and_run_job(job, booking(4, 1, 0.5), booking(5, 2)) == {(2, 2, 20.0): 1}


def test_expired_key_is_updated_without_double_counting(job):
    job = replace(job, versioning=Versioning(["booking_id"], ["position"]))
    land_and_run_job(
        job, booking(1, 1, position=5, note="private"), booking(2, 1, position=5)
    )
    expire(job.silver, lit(True))
    assert "note" not in get_expired_keys_table(job.silver.snapshot()).read().columns
    assert land_and_run_job(
        job, booking(1, 1, 12.0, position=6), booking(2, 1, 99.0, position=4)
    ) == {(1, 2, 22.0): 1}
    assert land_and_run_job(job, booking(1, 2, 12.0, position=7)) == {
        (1, 1, 10.0): 1,
        (2, 1, 12.0): 1,
    }
    assert to_multiset(job.silver.read(), "booking_id", "position") == {(1, 7): 1}


def test_erased_rows_are_excluded_from_rebuild_redelivery_and_change_feed(spark, job):
    land_and_run_job(
        job, booking(1, 1, user_id=7), booking(2, 1, user_id=8), booking(3, 1)
    )
    snapshot = erase(
        job.silver,
        create_df(spark, "user_id int", [(7,), (None,)]),
        MONTHLY_BOOKINGS,
        job.gold,
        ["created_at"],
    )
    with pytest.raises(ChangeFeedUnavailableError):
        snapshot.changes(since=0)
    job.silver.drop()
    assert land_and_run_job(job, booking(1, 1, user_id=7)) == {(1, 2, 20.0): 1}


def test_retention_applies_to_all_layers_between_runs(job):
    retention = Retention(bronze_days=30, silver_days=45, gold_days=70)
    job = replace(job, feed=replace(job.feed, columns="landed timestamp"))
    for run_month in (2, 3, 4, 5):
        now = datetime(2024, run_month, 5, tzinfo=timezone.utc)
        job.expire(retention, now, "landed")
        totals = land_and_run_job(
            job,
            *[
                booking(run_month, month, landed=now.isoformat())
                for month in range(1, run_month + 1)
            ],
        )
    assert totals == {
        (2, 4, 40.0): 1,
        (3, 3, 30.0): 1,
        (4, 2, 20.0): 1,
        (5, 1, 10.0): 1,
    }
    assert to_multiset(job.bronze.read(), "booking_id") == {(5,): 5, (4,): 4}
    assert to_multiset(job.silver.read(), "booking_id") == {(5,): 5, (4,): 4}
