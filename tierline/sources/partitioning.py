"""Table partitioning schemes.

A scheme is a SQL expression that maps a row to a non-null integer. It is stored with the table.
Each one here has a small, bounded range regardless of the data, so partition lists can be
collected to the driver and dirty values cannot create an excessive number of partitions.
"""

from __future__ import annotations

from calendar import timegm
from collections.abc import Collection

from tierline.functions.temporal import SECONDS_PER_DAY, build_timestamp_sql

SINGLE_PARTITION = "0"

# Rows whose month is missing or outside this year range go to the fallback partition.
FIRST_YEAR, LAST_YEAR = 1971, 2099
FALLBACK_PARTITION = 0


def partition_by_year_month(year: str = "year", month: str = "month") -> str:
    """Return SQL that partitions by calendar month, with values like 202403."""
    return f"IF({year} BETWEEN {FIRST_YEAR} AND {LAST_YEAR}, {year} * 100 + {month}, {FALLBACK_PARTITION})"


def partition_by_date_month(date_expr: str) -> str:
    """Return SQL that partitions by the month of a date."""
    return partition_by_year_month(f"year({date_expr})", f"month({date_expr})")


def partition_by_epoch_month(epoch_expr: str) -> str:
    """Return SQL that partitions by the UTC month of a value in epoch seconds."""
    days_expr = f"floor(try_cast({epoch_expr} AS BIGINT) / {SECONDS_PER_DAY})"
    return partition_by_date_month(f"date_from_unix_date(try_cast({days_expr} AS INT))")


def by_month(timestamp_expr: str) -> str:
    """Return SQL that partitions by the UTC month of a timestamp, date or ISO 8601 string."""
    return partition_by_epoch_month(
        f"unix_seconds({build_timestamp_sql(timestamp_expr)})"
    )


def build_epoch_range_filter(epoch_expr: str, partitions: Collection[int]) -> str:
    """Build a SQL filter covering these monthly partitions as epoch-second ranges, for Parquet predicate pushdown."""

    def get_start_epoch(month_index: int) -> int:
        return timegm((month_index // 12, month_index % 12 + 1, 1, 0, 0, 0))

    months = {
        partition // 100 * 12 + partition % 100 - 1
        for partition in partitions
        if partition != FALLBACK_PARTITION
    }
    range_starts, range_ends = (
        sorted(month for month in months if month + step not in months)
        for step in (-1, 1)
    )
    predicates = [
        f"{epoch_expr} >= {get_start_epoch(start)} AND {epoch_expr} < {get_start_epoch(end + 1)}"
        for start, end in zip(range_starts, range_ends)
    ]
    if FALLBACK_PARTITION in partitions:
        predicates += [
            f"{epoch_expr} < {get_start_epoch(FIRST_YEAR * 12)}",
            f"{epoch_expr} >= {get_start_epoch(LAST_YEAR * 12 + 12)}",
        ]
    return " OR ".join(predicates) or "false"
