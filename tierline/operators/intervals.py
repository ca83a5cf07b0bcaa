"""Date range operations implemented with aggregations instead of self-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    last_day,
    least,
    lit,
    month,
    sequence,
    when,
    year,
)

from tierline.functions.columns import record
from tierline.functions.temporal import to_month_index, from_month_index
from tierline.operators.skew import join_dimension
from tierline.runtime import materialize


def split_by_month(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each date range into one row per calendar month. ``end_col`` is exclusive.

    Adds ``year``, ``month``, the ``first_day`` covered in that month and the number of ``days``.
    Rows with an empty range or a null bound are dropped.
    """
    first_date = col(start_col)
    last_date = date_sub(end_col, 1)
    monthly_df = df.filter(col(end_col) > first_date).withColumn(
        "_month",
        explode(sequence(to_month_index(first_date), to_month_index(last_date))),
    )
    day = col("first_day")
    return (
        monthly_df.withColumn(
            "first_day", greatest(first_date, from_month_index(col("_month")))
        )
        .withColumns(
            {
                "year": year(day),
                "month": month(day),
                "days": datediff(least(last_date, last_day(day)), day) + 1,
            }
        )
        .drop("_month")
    )


def covered_days(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the number of distinct ``covered_days`` and the ``days_in_month`` for each key and month.

    The days of a month fit in a single bitmask, so ranges are combined with a bitwise OR instead of
    being exploded into one row per day.
    """
    day_mask = expr("shiftleft(shiftleft(1L, days) - 1, dayofmonth(first_day))")
    by_month = split_by_month(df, start_col, end_col).groupBy(*keys, "year", "month")
    coverage_df = by_month.agg(bit_count(bit_or(day_mask)).alias("covered_days"))
    return coverage_df.withColumn(
        "days_in_month", expr("dayofmonth(last_day(make_date(year, month, 1)))")
    )


def with_overlap_count(
    df: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Add ``overlap_count`` to each non-empty date range: how many other ranges with the same key overlap it.

    This is the number of ranges that start before it ends, minus those that have ended by its start,
    minus one for the range itself. Identical ranges are pre-aggregated, so the size of a window
    partition depends on the date span rather than the row count.
    """
    range_cols = [key, start_col, end_col]
    endpoints = array(
        record(_day=col(start_col), _opens=lit(True)),
        record(_day=col(end_col), _opens=lit(False)),
    )
    events_df = (
        df.groupBy(range_cols)
        .agg(count("*").alias("_ranges"))
        .repartition(key)
        .select("*", inline(endpoints))
    )
    # On the same day, end events sort before start events.
    window = Window.partitionBy(key).orderBy("_day", "_opens")
    started_count = expr("sum(IF(_opens, _ranges, 0))").over(window)
    ended_count = expr("sum(IF(_opens, 0, _ranges))").over(window)
    terms_df = events_df.withColumn(
        "_term", when(col("_opens"), -ended_count).otherwise(started_count)
    )
    counts_df = terms_df.groupBy(range_cols).agg(
        (F.sum("_term") - 1).alias("overlap_count")
    )
    return join_dimension(
        df, materialize(counts_df.filter("overlap_count > 0")), range_cols
    ).fillna(0, ["overlap_count"])
