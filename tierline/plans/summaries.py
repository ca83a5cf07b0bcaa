"""The gold tables of the rental platform, defined over its silver tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, day, expr

from tierline.functions.bookings import VALID_RATING
from tierline.functions.columns import with_missing_columns
from tierline.functions.temporal import build_timestamp_sql, to_utc_date, with_month
from tierline.operators.intervals import split_by_month
from tierline.plans.gold import Summary
from tierline.sources.partitioning import (
    FALLBACK_PARTITION,
    by_month,
    partition_by_date_month,
    partition_by_year_month,
)

TOTALS = "total_count bigint, total_revenue double"

# A stay of up to this many nights spans at most two calendar months.
SHORT_STAY_NIGHTS = 29


def by_calendar_month(
    time_column: str,
    measures: Mapping[str, str],
    dimensions: Sequence[str] = (),
    condition: str = "true",
    drop_empty: bool = False,
    additive: bool = False,
    daily: bool = False,
) -> Summary:
    """Build a summary grouped by the UTC month of ``time_column``, a timestamp, date or ISO string column.

    ``measures`` maps a column definition like ``"total double"`` to its SQL aggregate expression.
    ``dimensions`` defines additional grouping columns, and ``condition`` filters the source rows.
    With ``daily``, rows are also grouped by ``day``. Rows without a date are excluded, and columns
    missing from the source are treated as null.
    """
    key_definitions = [*dimensions, "year int", "month int", *["day int"] * daily]
    keys = tuple(definition.split()[0] for definition in key_definitions)
    grouping_exprs = (time_column, condition, *keys[: len(dimensions)])
    measure_exprs = tuple(measures.values())

    def assign_groups(df: DataFrame) -> DataFrame:
        timestamp = expr(build_timestamp_sql(time_column))
        dated_df = with_month(
            with_missing_columns(df, grouping_exprs + measure_exprs).filter(condition),
            timestamp,
        )
        return (
            dated_df.withColumn("day", day(to_utc_date(timestamp)))
            if daily
            else dated_df
        )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[
                expr(sql).alias(definition.split()[0])
                for definition, sql in measures.items()
            ]
        )

    return Summary(
        schema=", ".join([*key_definitions, *measures]),
        keys=keys,
        assign=assign_groups,
        aggregate=aggregate,
        drop_empty=drop_empty,
        additive=additive,
        source_partitioning=by_month(time_column),
        source_partitions=f"array({partition_by_year_month()})",
        places_by=grouping_exprs,
        measures_by=measure_exprs,
    )


def count_and_revenue(
    count_column: str = "booking_id", revenue_column: str = "total_amount"
) -> dict[str, str]:
    """Return measures for ``by_calendar_month``. Rows with a null ``count_column`` still contribute to revenue."""
    return {
        "total_count bigint": f"count({count_column})",
        "total_revenue double": f"sum({revenue_column})",
    }


MONTHLY_BOOKINGS = by_calendar_month("created_at", count_and_revenue(), additive=True)

MONTHLY_BOOKINGS_BY_PROPERTY = by_calendar_month(
    "created_at",
    count_and_revenue(),
    ["property_id bigint"],
    condition="property_id IS NOT NULL",
    drop_empty=True,
    additive=True,
)

MONTHLY_PAYMENTS = by_calendar_month(
    "payment_time",
    {
        "payment_count bigint": "count(*)",
        "charged double": "sum(IF(amount > 0, amount, 0))",
        "refunded double": "sum(IF(amount < 0, -amount, 0))",
    },
    ["payment_method string", "status string"],
    drop_empty=True,
    additive=True,
)

MONTHLY_REVIEWS = by_calendar_month(
    "created_at",
    {
        "review_count bigint": "count(*)",
        "rated_count bigint": f"count({VALID_RATING})",
        "avg_rating double": f"avg({VALID_RATING})",
    },
    ["property_id bigint"],
    condition="property_id IS NOT NULL",
    drop_empty=True,
)


def _aggregate_stays(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("year", "month").agg(
        count("*").alias("stay_count"),
        F.sum("days").alias("night_count"),
        expr("sum(total_amount * days / datediff(check_out, check_in))").alias(
            "stay_revenue"
        ),
    )


_PREVIOUS_MONTH = partition_by_year_month(
    "IF(month = 1, year - 1, year)", "IF(month = 1, 12, month - 1)"
)

# Short stays are partitioned by check-in month and the few long stays share the fallback partition,
# so computing any month reads only three partitions.
MONTHLY_STAYS = Summary(
    schema="year int, month int, stay_count bigint, night_count bigint, stay_revenue double",
    keys=("year", "month"),
    assign=lambda df: split_by_month(df, "check_in", "check_out"),
    aggregate=_aggregate_stays,
    additive=True,
    source_partitioning=partition_by_date_month(
        f"IF(datediff(check_out, check_in) <= {SHORT_STAY_NIGHTS}, check_in, NULL)"
    ),
    source_partitions=f"array({partition_by_year_month()}, {_PREVIOUS_MONTH}, {FALLBACK_PARTITION})",
)
