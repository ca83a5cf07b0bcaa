"""Tests that the sales cube matches Spark's built-in cube with a distinct count."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tests.support import to_multiset, collect_plan_metrics
from tierline.reports.sales import CUBE_DIMENSIONS, sales_cube


def test_distinct_guest_count_is_exact_without_shuffling_rows_per_grouping_set(spark):
    bookings = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS booking_id",
        "IF(id % 10 = 0, 1, nullif(pmod(hash(id, 1), 6000), 0)) AS user_id",
        "pmod(hash(id, 2), 5) AS property_id",
        "get(array('web', 'app'), pmod(hash(id, 3), 3)) AS channel",
        "get(array(2023, 2024), pmod(hash(id, 4), 3)) AS year",
        "unix_date(make_date(year, 6, 1)) * 86400L AS created_at",
        "double(id % 7) AS total_amount",
    )
    properties = spark.range(4).selectExpr(
        "id AS property_id",
        "IF(id < 2, 'room', 'villa') AS property_type",
        "id % 2 AS destination_id",
    )
    destinations = spark.range(1).selectExpr(
        "id AS destination_id", "'Norway' AS country"
    )
    enriched_df = bookings.join(properties, "property_id", "left").join(
        destinations, "destination_id", "left"
    )
    expected = enriched_df.cube(*CUBE_DIMENSIONS).agg(
        count("*"), F.sum("total_amount"), count_distinct("user_id")
    )
    cube = sales_cube(bookings, properties, destinations)
    assert to_multiset(cube.drop("grouped_by")) == to_multiset(expected)
    assert (
        0
        < sum(collect_plan_metrics(cube, "Exchange", "shuffleRecordsWritten"))
        < 3 * 20_000
    )
