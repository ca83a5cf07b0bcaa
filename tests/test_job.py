from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

from tests.support import (
    assert_equals_sql,
    to_multiset,
    write_landing_file,
    get_sample_dir,
)
from tierline import LayeredJob, cli
from tierline.plans.config import load_jobs
from tierline.plans.lake import LAYERS
from tierline.plans.summaries import MONTHLY_BOOKINGS
from tierline.queries.__main__ import main as run_ready_made_job
from tierline.queries.common_sql import MONTHLY_TOTALS
from tierline.queries.recovery import run_with_injected_failure

EXAMPLE_JOB_FILE = str(Path(__file__).parent.parent / "examples" / "rentals.toml")
BOOKING_JSON = '{"booking_id": 1, "total_amount": 2, "created_at": 1704067200}'


@pytest.fixture
def job(lake) -> LayeredJob:
    return LayeredJob.in_lake(lake, "bookings", summary=MONTHLY_BOOKINGS)


def get_layer_versions(job: LayeredJob) -> list[int]:
    return [getattr(job, layer).snapshot().version for layer in LAYERS]


def test_run_without_new_files_is_noop(job):
    job.run()
    assert job.gold.read().count() == 0
    write_landing_file(
        job.feed.path, "batch_00.json/a.json", BOOKING_JSON, BOOKING_JSON
    )
    job.run()
    versions_before = get_layer_versions(job)
    job.run()
    assert get_layer_versions(job) == versions_before
    assert to_multiset(job.gold.read()) == Counter([(2024, 1, 2, 4.0)])


def test_columns_not_yet_ingested_are_null(job):
    totals = []
    for i, line in enumerate(
        ['{"status": "new"}', '{"created_at": 1704067200}', BOOKING_JSON]
    ):
        write_landing_file(job.feed.path, f"{i}.json", line)
        job.run()
        totals.append(to_multiset(job.gold.read()))
    assert totals == [{}, {(2024, 1, 0, None): 1}, {(2024, 1, 1, 2.0): 1}]


def test_gold_aggregates_rows_with_string_timestamps(job):
    for name, created_at in (
        ("a.json", "2024-01-31T23:00:00.000-02:00"),
        ("b.json", "2024-02-05"),
    ):
        write_landing_file(
            job.feed.path,
            name,
            json.dumps({"booking_id": 1, "total_amount": 2, "created_at": created_at}),
        )
        job.run()
    assert dict(job.silver.read().dtypes)["created_at"] == "string"
    assert to_multiset(job.gold.read()) == Counter([(2024, 2, 2, 4.0)])


@pytest.mark.parametrize("after_publishing", [False, True])
def test_rows_are_processed_exactly_once_after_failure_in_any_stage(
    job, after_publishing
):
    write_landing_file(job.feed.path, "first.json", BOOKING_JSON)
    job.run()
    for stage, layer in enumerate(LAYERS):
        write_landing_file(job.feed.path, f"{layer}.json", BOOKING_JSON)
        versions_before = get_layer_versions(job)
        assert run_with_injected_failure(job, layer, after_publishing)
        num_committed = stage + after_publishing
        assert [
            new - old for new, old in zip(get_layer_versions(job), versions_before)
        ] == [1] * num_committed + [0] * (3 - num_committed)
        job.run()
        assert get_layer_versions(job) == [version + 1 for version in versions_before]
    assert job.bronze.read().count() == job.silver.read().count() == 4
    assert to_multiset(job.gold.read()) == Counter([(2024, 1, 4, 8.0)])


def test_configured_cdc_job_propagates_updates_and_deletes_to_gold(lake):
    job = load_jobs(lake, EXAMPLE_JOB_FILE)["booking_updates"]
    monthly_counts = []
    job.run()
    january = {"created_at": 1704067200}
    february = {"created_at": 1706745600}
    batches = [
        [(1, 1, january), (2, 2, january), (3, None, january)],
        [(5, 1, february | {"status": "moved"}), (6, 2, {"is_deleted": True})],
        [(4, 2, january)],
    ]
    for batch_no, changes in enumerate(batches):
        lines = [
            json.dumps({"update_id": update_id, "booking_id": key} | values)
            for update_id, key, values in changes
        ]
        write_landing_file(job.feed.path, f"{batch_no}.json", *lines)
        job.run()
        monthly_counts.append(to_multiset(job.gold.read(), "month", "live_bookings"))
    assert monthly_counts == [Counter([(1, 2)]), Counter([(2, 1)]), Counter([(2, 1)])]
    assert to_multiset(
        lake.table("silver", "booking_updates_without_key").read(), "update_id"
    ) == Counter([(3,)])


def test_unknown_config_key_error_includes_section_name(lake, tmp_path):
    job_file = tmp_path / "jobs.toml"
    job_file.write_text('[orders]\nformat = "csv"\n')
    with pytest.raises(ValueError, match=r"\[orders\].*format"):
        load_jobs(lake, str(job_file))


def test_cli_runs_jobs_and_maintenance_commands(lake, capsys):
    def run_cli(*args: str) -> list[dict]:
        cli.main(["--lake", lake.root, *args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    data_dir = get_sample_dir("sf0.001")
    run_cli("export", data_dir, "bookings", "hosts")
    assert [
        line["version"]
        for line in run_cli("run", EXAMPLE_JOB_FILE, "bookings", "hosts")
    ] == [0] * 5
    run_cli("drop", "silver", "bookings")
    assert len(run_cli("tables")) == 4
    with pytest.raises(SystemExit, match="no table"):
        run_cli("show", "silver", "bookings")
    assert [
        line["version"]
        for line in run_cli("run", EXAMPLE_JOB_FILE, "bookings", "--layers", "silver")
    ] == [0]
    assert len(run_cli("history", "gold", "bookings_monthly")) == 1
    run_cli("run", EXAMPLE_JOB_FILE, "bookings")
    reconciliation_sql = "SELECT (SELECT count(*) FROM bronze_bookings) - count(*) AS lost FROM silver_bookings"
    assert run_cli("sql", reconciliation_sql) == [{"lost": 0}]
    assert_equals_sql(
        lake.table("gold", "bookings_monthly").read(), data_dir, MONTHLY_TOTALS
    )
    assert [
        line["operation"] for line in run_cli("history", "gold", "bookings_monthly")
    ] == ["merge", "append"]
    assert (
        len(
            run_cli(
                "show",
                "gold",
                "bookings_monthly",
                "--changes-since",
                "1",
                "--rows",
                "3",
            )
        )
        == 3
    )
    assert {
        line["_change_type"]
        for line in run_cli("diff", "silver", "hosts", "-1", "host_id")
    } == {"insert"}
    assert {
        line["operation"] for line in run_cli("expire", "--as-of", "2999-01-01")
    } == {"expire"}
    assert run_cli("show", "silver", "hosts") == []
    assert len(run_cli("unused", "silver", "hosts")) == 1


def test_builtin_job_runs_from_cli(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    output_path = str(tmp_path / "result")
    run_ready_made_job(["gold_refresh_monthly", data_dir, "--output", output_path])
    assert_equals_sql(spark.read.parquet(output_path), data_dir, MONTHLY_TOTALS)
