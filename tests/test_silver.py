from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import to_multiset, create_df
from tierline import LayeredJob, Versioning
from tierline.errors import CheckpointMismatchError
from tierline.plans import maintenance, silver


@pytest.fixture
def job(lake) -> LayeredJob:
    return LayeredJob.in_lake(lake, "feed")


def test_rules_match_columns_by_name_and_type(spark):
    converted_ddl = "a_at bigint, b_time double, `c.d_at` int, check_in string"
    unchanged_ddl = "d_at string, e_at smallint, f_at decimal(12,0), g_at float, at_x bigint, H_AT bigint, check_out bigint"
    df = create_df(spark, f"{converted_ddl}, {unchanged_ddl}", [])
    result = silver.apply_silver_rules(df)
    assert result.columns == [*df.columns, "is_invalid", "_silver_processed_at"]
    assert [dtype for _, dtype in result.dtypes[:4]] == [
        "timestamp",
        "timestamp",
        "timestamp",
        "date",
    ]
    assert result.dtypes[4:-2] == df.dtypes[4:]


def test_rows_with_null_ids_are_flagged_not_dropped(spark):
    df = create_df(
        spark,
        "booking_id int, user_id int",
        [(1, 10), (2, None), (None, 3), (None, None)],
    )
    assert [row.is_invalid for row in silver.apply_silver_rules(df).collect()] == [
        False,
        True,
        True,
        True,
    ]
    assert not any(
        row.is_invalid for row in silver.apply_silver_rules(df.toDF("x", "y")).collect()
    )


def test_refine_is_idempotent_and_applies_rules_to_new_columns(spark, job):
    job.bronze.append(create_df(spark, "a_id int", [(1,)]))
    job.refine()
    job.bronze.append(
        create_df(spark, "a_id int, b_id int, seen_at bigint", [(2, None, 60)])
    )
    job.refine()
    job.refine()
    actual = to_multiset(
        job.silver.read(),
        "a_id",
        "unix_seconds(seen_at)",
        "is_invalid",
        "_silver_processed_at IS NOT NULL",
    )
    assert actual == Counter([(1, None, False, True), (2, 60, True, True)])
    assert job.silver.snapshot().version == 1


def test_strict_mode_rejects_entire_invalid_load_and_continues(spark, job):
    strict_job = replace(job, strict_dates=True)
    for loads in (
        [[("2024-1-5",), (None,)]],
        [[("2024",), ("2024-13-45",)], [("2025",)]],
        [[("",)]],
        [[("2026",)]],
        [],
    ):
        for load in loads:
            job.bronze.append(create_df(spark, "check_in string", load))
        strict_job.refine()
    accepted_dates = [date(2024, 1, 5), None, date(2025, 1, 1), date(2026, 1, 1)]
    assert to_multiset(job.silver.read(), "check_in") == Counter(
        (day,) for day in accepted_dates
    )
    audit_rows = to_multiset(
        silver.get_load_audit_table(job.silver).read(),
        "source_version",
        "row_count",
        "bad_rows",
        "least_bad_text",
    )
    assert sorted(audit_rows.elements()) == [
        (0, 2, 0, None),
        (1, 2, 1, "2024-13-45"),
        (2, 1, 0, None),
        (3, 1, 1, ""),
        (4, 1, 0, None),
    ]


def test_rebuild_does_not_restore_expired_rows(spark, job):
    job.bronze.append(spark.range(4))
    job.refine()
    maintenance.expire(job.bronze, col("id") < 2)
    job.refine()
    assert job.silver.read().count() == 4
    job.silver.drop()
    job.refine()
    job.bronze.append(spark.range(4, 5))
    job.refine()
    assert to_multiset(job.silver.read(), "id") == Counter([(2,), (3,), (4,)])


def test_recreated_source_raises_instead_of_duplicating_rows(spark, job):
    job.bronze.append(spark.range(2))
    job.refine()
    job.bronze.drop()
    job.bronze.append(spark.range(2))
    with pytest.raises(CheckpointMismatchError):
        job.refine()


def test_versions_are_ranked_before_fractional_seconds_are_truncated(spark, lake, job):
    null_key_table = lake.table("silver", "unkeyed")
    versioning = Versioning(("key",), ("updated_at", "value"))
    for rows in (
        [(1, 10.75, "a"), (None, 1.0, "lost")],
        [(1, 10.25, "z"), (2, None, "b")],
        [],
    ):
        job.bronze.append(
            create_df(spark, "key int, updated_at double, value string", rows)
        )
        silver.refine_latest(
            job.bronze,
            job.silver,
            null_key_table,
            job.checkpoints,
            versioning,
            enrich=lambda df: df,
        )
    assert to_multiset(job.silver.read(), "key", "value") == Counter(
        [(1, "a"), (2, "b")]
    )
    assert to_multiset(null_key_table.read(), "value") == Counter([("lost",)])


def test_rebuild_does_not_duplicate_null_key_rows(spark, lake, job):
    versioned_job = replace(job, versioning=Versioning(["key"], ["value"]))
    job.bronze.append(create_df(spark, "key int, value int", [(1, 1), (None, 2)]))
    versioned_job.refine()
    job.silver.drop()
    versioned_job.refine()
    assert to_multiset(job.silver.read(), "value") == Counter([(1,)])
    assert to_multiset(
        lake.table("silver", "feed_without_key").read(), "value"
    ) == Counter([(2,)])
