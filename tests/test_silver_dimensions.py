"""Tests for dimension joins on a silver table deduplicated by key."""

from __future__ import annotations

from functools import partial

from tests.support import to_multiset, create_df, collect_plan_metrics, setting
from tierline import Versioning
from tierline.operators.skew import Dimension
from tierline.plans import silver
from tierline.plans.erasures import record_erasure
from tierline.queries.refinement import silver_clean_join_dedupe
from tierline.sources.table import Snapshot


def test_large_dimension_joins_do_not_shuffle_full_booking_rows(
    spark, tmp_path, monkeypatch
):
    id_columns = ("id AS booking_id", "id AS user_id", "id AS property_id")
    tables = {
        "bookings": (
            *id_columns,
            "repeat('x', 10000) AS special_requests",
            "0 AS batch_no",
        ),
        "users": ("id AS user_id", "'Norway' AS country"),
        "rental_properties": ("id AS property_id", "id + 7 AS host_id"),
    }
    for name, columns in tables.items():
        spark.range(100, numPartitions=2).selectExpr(*columns).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    original_replace = Snapshot.replace
    shuffle_bytes = []

    def replace_with_metrics(self, folders, df, *args, **kwargs):
        shuffle_bytes.extend(collect_plan_metrics(df, "Exchange", "dataSize"))
        return original_replace(self, folders, df, *args, **kwargs)

    monkeypatch.setattr(Snapshot, "replace", replace_with_metrics)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = silver_clean_join_dedupe(spark, str(tmp_path))
    assert to_multiset(joined_df, "user_country", "host_id - booking_id") == {
        ("Norway", 7): 100
    }
    assert 0 < sum(shuffle_bytes) < 2.5 * 100 * 10_000


def test_keeps_one_joined_row_per_key_and_ignores_erased_versions(
    spark, lake, either_join
):
    source, target, null_key_table = (
        lake.table("silver", name) for name in ("source", "latest", "unkeyed")
    )
    property_hosts = create_df(
        spark, "property_id long, host_id long", [(1, 10), (2, 20), (2, 21), (None, 30)]
    )
    run_refine = partial(
        silver.refine_latest,
        *(
            source,
            target,
            null_key_table,
            lake.checkpoint("latest"),
            Versioning(["id"], ["position"]),
        ),
        dimensions=[Dimension.measured(property_hosts, ["property_id"])],
    )
    schema = "id long, position long, property_id long"
    source.append(
        create_df(
            spark, schema, [(1, 1, 1), (1, 2, 2), (2, 1, None), (3, 1, 9), (None, 1, 1)]
        )
    )
    run_refine()
    expected = {(1, 21, False): 1, (2, None, True): 1, (3, None, False): 1}
    assert to_multiset(target.read(), "id", "host_id", "is_invalid") == expected
    record_erasure(target, create_df(spark, "host_id long", [(10,)]))
    source.append(create_df(spark, schema, [(4, 1, 2), (4, 2, 1)]))
    run_refine()
    assert to_multiset(target.read(), "id", "host_id", "is_invalid") == expected | {
        (4, 21, False): 1
    }
