"""Tests for task configs, catalog publishing and data repair. The invalid lines are synthetic test data."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import to_multiset, write_landing_file
from tierline import Feed, LayeredJob, cli
from tierline.plans.config import load_tasks
from tierline.plans.maintenance import expire
from tierline.plans.repair import REPAIRED_FIELDS, get_rescued_string, repair
from tierline.plans.summaries import (
    MONTHLY_BOOKINGS,
    by_calendar_month,
    count_and_revenue,
)
from tierline.plans.tasks import Task, run_tasks
from tierline.queries.lifecycle import SHARED_SILVER_JOB
from tierline.queries.replay import DECLARED_COLUMNS

BOOKING_JSON = '{"booking_id": 1, "total_amount": 2, "created_at": 1704067200}'


def test_shared_silver_table_supports_reruns_and_rebuild_after_expiry(lake):
    tasks = load_tasks(lake, SHARED_SILVER_JOB)
    silver = lake.table("silver", "bookings")
    write_landing_file(lake.landing("bookings"), "a.json", BOOKING_JSON)
    write_landing_file(
        lake.landing("affiliate_bookings"),
        "a.json",
        BOOKING_JSON.replace("}", ', "affiliate_id": 3}'),
    )
    run_tasks(tasks)
    versions = [task.target.snapshot().version for task in tasks.values()]
    run_tasks(tasks)
    assert [task.target.snapshot().version for task in tasks.values()] == versions
    assert to_multiset(silver.read(), "affiliate_id") == {(None,): 1, (3,): 1}

    expire(lake.table("bronze", "affiliate_bookings"), lit(True))
    silver.drop()
    write_landing_file(lake.landing("affiliate_bookings"), "b.json", BOOKING_JSON)
    run_tasks(tasks)
    assert to_multiset(lake.table("gold", "bookings_daily").read()) == {
        (2024, 1, 1, 3, 6.0): 1
    }


def test_failed_task_blocks_downstream_tasks(lake):
    started, table = [], lake.table("silver", "any")
    tasks = {
        "last": Task("silver", table, lambda: started.append("last"), ["failing"]),
        "failing": Task("silver", table, lambda: 1 / 0, ["first"]),
        "first": Task("silver", table, lambda: started.append("first")),
    }
    with pytest.raises(ZeroDivisionError):
        run_tasks(tasks)
    assert started == ["first"]


@pytest.mark.parametrize(
    ("extra", "complaint"),
    [('after = ["c"]', "does not define"), ('checkpoint = "a"', "own")],
)
def test_invalid_task_config_is_rejected(lake, tmp_path, extra, complaint):
    sections = [
        f'[tasks.{name}]\nlayer = "bronze"\nsource = "{name}"\ntarget = "{name}"\n'
        for name in "ab"
    ]
    (tmp_path / "job.toml").write_text("".join(sections) + extra)
    with pytest.raises(ValueError, match=complaint):
        load_tasks(lake, str(tmp_path / "job.toml"))


def test_published_tables_are_current_in_another_session_and_exportable(spark, lake):
    job = LayeredJob.in_lake(lake, "bookings", summary=MONTHLY_BOOKINGS)
    reader_session = spark.newSession()
    schema_suffix = uuid.uuid4().hex
    for count, line in enumerate(
        [BOOKING_JSON, BOOKING_JSON.replace("}", ', "note": "new"}')], start=1
    ):
        write_landing_file(job.feed.path, f"{count}.json", line)
        job.run()
        cli.main(["--lake", lake.root, "--publish", schema_suffix, "tables"])
        assert to_multiset(
            reader_session.table(f"gold_{schema_suffix}.bookings_monthly")
        ) == {(2024, 1, count, 2.0 * count): 1}
        assert (
            reader_session.table(f"silver_{schema_suffix}.bookings").columns
            == job.silver.read().columns
        )
    assert "(retention,90_days)" in str(
        reader_session.sql(f"DESCRIBE SCHEMA EXTENDED silver_{schema_suffix}").collect()
    )
    cli.main(
        [
            "--lake",
            lake.root,
            "export",
            "--from-catalog",
            f"gold_{schema_suffix}",
            "bookings_monthly",
        ]
    )
    assert (
        spark.read.json(f"{lake.landing('bookings_monthly')}/batch_00.json")
        .first()
        .total_count
        == 2
    )


def test_repair_reassigns_months_idempotently_without_restoring_expired_rows(lake):
    summary = by_calendar_month(
        "created_at", count_and_revenue(), drop_empty=True, additive=True
    )
    job = LayeredJob.in_lake(
        lake, "feed", Feed(lake.landing("feed"), columns=DECLARED_COLUMNS), summary
    )
    repairable_line = (
        '{"booking_id": 2, "total_amount": "1.5", "created_at": 1704067200000}'
    )
    expired_line = '{"booking_id": 3, "total_amount": "7", "created_at": 1709251200}'
    write_landing_file(
        job.feed.path,
        "a.json",
        BOOKING_JSON,
        repairable_line,
        repairable_line,
        expired_line,
        "broken",
    )
    job.run()
    expire(job.silver, col("booking_id") == 3)
    rules = {
        "total_amount": get_rescued_string("total_amount").try_cast("double"),
        "created_at": expr("IF(created_at > 1e11, created_at DIV 1000, NULL)"),
    }
    repaired = repair(job.bronze, job.silver, rules)
    job.refresh()
    assert to_multiset(
        repaired.read(), "booking_id", f"array_size({REPAIRED_FIELDS})"
    ) == {(1, None): 1, (2, 2): 2, (None, None): 1}
    assert to_multiset(job.gold.read()) == {(2024, 1, 3, 5.0): 1, (2024, 3, 1, None): 1}
    assert repair(job.bronze, job.silver, rules).version == repaired.version
    assert job.bronze.snapshot().version == 0
