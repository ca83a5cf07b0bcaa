from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr, unix_seconds

from tests.support import create_df, setting
from tierline.functions.bookings import cents
from tierline.functions.temporal import (
    floor_div,
    from_epoch,
    build_timestamp_sql,
    parse_date,
    to_utc_date,
)
from tierline.sources.partitioning import partition_by_epoch_month


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    def evaluate_expression(expression, data_type, values):
        df = create_df(spark, f"x {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(expression(col("x"))).collect()]

    with setting(spark, "spark.sql.ansi.enabled", request.param):
        yield evaluate_expression


def test_from_epoch_truncates_fractional_seconds_toward_zero(evaluate):
    cases = {
        1730611800.9: 1730611800,
        1730615400.0: 1730615400,
        -1.5: -1,
        -0.5: 0,
        1704067200000.0: 1704067200000,
    }
    assert evaluate(lambda x: unix_seconds(from_epoch(x)), "double", cases) == list(
        cases.values()
    )


def test_from_epoch_returns_null_for_invalid_or_out_of_range_values(evaluate):
    max_epoch = 9_223_372_036_854
    doubles = [None, math.nan, math.inf, -math.inf, max_epoch + 0.9, max_epoch + 0.5]
    assert evaluate(lambda x: unix_seconds(from_epoch(x)), "double", doubles) == [
        None
    ] * 5 + [max_epoch]
    integers = [max_epoch, -max_epoch, max_epoch + 1, -max_epoch - 1, -(2**63)]
    assert evaluate(lambda x: unix_seconds(from_epoch(x)), "bigint", integers) == [
        max_epoch,
        -max_epoch,
        None,
        None,
        None,
    ]


def test_days_begin_at_midnight_utc(evaluate):
    dates = evaluate(
        lambda x: to_utc_date(from_epoch(x)), "bigint", [-1, 0, 1704067199, 1704067200]
    )
    assert dates == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
    ]


def test_parses_date_strings(evaluate):
    valid = ["2024-01-01", "2024-1-1", " 2024-01-01 ", "2024", "2024-01"]
    valid += ["2024-01-01T23:00-08:00", "2024-1-1 any\nthing"]
    invalid = [None, "", "2024-13-45", "2023-02-29", "24-01-01", "+2024-01-01", "02024"]
    invalid += ["2024-01 x", "2024-01-01\n", "٢٠٢٤"]
    assert evaluate(parse_date, "string", valid + invalid) == [date(2024, 1, 1)] * len(
        valid
    ) + [None] * len(invalid)


def test_parses_iso_timestamp_strings(evaluate):
    noon_strings = [
        *(
            "2024-03-05T12:00:00.000Z",
            "2024-03-05T12:00:00",
            " 2024-03-05 12:00 ",
            "2024-03-05T12Z",
        ),
        *("2024-03-05T12:00Z", "2024-03-05T17:30+05:30", "2024-03-05T17:30:00+0530"),
        "2024-03-05T04:00:00,1234567891-08",
    ]
    invalid = [
        None,
        "",
        "unknown",
        "2024",
        "12:00",
        "2024-02-30",
        "2024-03-05T25:00:00Z",
        "2024-03-05T12:00:00 PST",
    ]
    expected = int(datetime.fromisoformat("2024-03-05T12:00Z").timestamp())
    epochs = evaluate(
        lambda _: unix_seconds(expr(build_timestamp_sql("x"))),
        "string",
        [*noon_strings, "2024-03-05", *invalid],
    )
    assert epochs == [expected] * len(noon_strings) + [expected - 12 * 3600] + [
        None
    ] * len(invalid)


@pytest.mark.parametrize("data_type", ["date", "timestamp_ntz"])
def test_timezone_naive_values_are_interpreted_as_utc(evaluate, data_type):
    timestamp_col = expr(build_timestamp_sql(f"CAST(x AS {data_type})"))
    assert evaluate(
        lambda _: unix_seconds(timestamp_col), "string", ["2024-01-01", None]
    ) == [1704067200, None]


def test_floor_division_is_exact(evaluate):
    numbers = [-(2**63), -86401, -86400, -1, 0, 86399, 2**63 - 1]
    assert evaluate(lambda x: floor_div(x, 86400), "bigint", numbers) == [
        number // 86400 for number in numbers
    ]


def test_cents_rounds_half_away_from_zero(evaluate):
    assert evaluate(cents, "double", [0.125, -0.125, 19.99, math.nan, None]) == [
        13,
        -13,
        1999,
        None,
        None,
    ]


def test_invalid_or_out_of_range_epochs_use_default_partition(evaluate):
    epochs = [1704067200.0, 1704067199.5, None, math.nan, -1.0, 1704067200000.0, 1e18]
    assert evaluate(
        lambda _: expr(partition_by_epoch_month("x")), "double", epochs
    ) == [202401, 202312, 0, 0, 0, 0, 0]
