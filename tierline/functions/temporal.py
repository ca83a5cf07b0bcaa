"""Parse raw timestamps and dates.

All calendar arithmetic uses UTC regardless of the session time zone. Unparseable values return
null whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    make_date,
    month,
    pmod,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# A timestamp is a signed 64-bit count of microseconds.
MAX_EPOCH_SECONDS = (2**63 - 1) / 1e6

# yyyy, yyyy-m or yyyy-m-d; a time after the day is ignored.
_DATE_PATTERN = r"(?s)\A\d{4}(-\d{1,2}(-\d{1,2}([T ].*)?)?)?\z"

# ISO 8601: a date and optionally a time of day (group 1), then optionally Z or an offset (group 2).
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?)?)(?:Z|([+-]\d\d(?::?\d\d)?))?\z"


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, truncating toward zero. Out-of-range values become null."""
    in_range = seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return timestamp_seconds(when(in_range, seconds).cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy[-m[-d]]`` string as a date. Other formats and invalid dates become null."""
    trimmed = trim(text)
    return when(trimmed.rlike(_DATE_PATTERN), trimmed).try_cast("date")


def build_timestamp_sql(value: str) -> str:
    """Build SQL that converts a timestamp, date or ISO 8601 string to a timestamp, or null if unparseable.

    Values without a time zone are treated as UTC. The result is a SQL string rather than a Column
    so that it can be stored in a table's partition spec.
    """
    local_time, offset = (
        f"regexp_extract(trim(CAST({value} AS STRING)), r'{_ISO_TIMESTAMP_PATTERN}', {group})"
        for group in (1, 2)
    )
    # Spark parses a time zone only after a seconds field, so cast through TIMESTAMP_NTZ to fill it in.
    zoned_time = f"try_cast(replace({local_time}, ',', '.') AS TIMESTAMP_NTZ) || ' UTC' || {offset}"
    return f"IF(typeof({value}) = 'timestamp', CAST({value} AS TIMESTAMP), try_cast({zoned_time} AS TIMESTAMP))"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full bigint range."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_month_index(date: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months have consecutive indexes."""
    return year(date) * 12 + month(date) - 1


def from_month_index(index: Column) -> Column:
    """Return the first day of the month for an index from ``to_month_index``."""
    return make_date(floor(index / 12).cast("int"), pmod(index, lit(12)) + 1, lit(1))


def with_month(
    df: DataFrame, timestamp: Column, keep_undated: bool = False
) -> DataFrame:
    """Add the UTC ``year`` and ``month`` of ``timestamp``. Drop rows where it is null unless ``keep_undated`` is set."""
    utc_date = to_utc_date(timestamp)
    filtered_df = df if keep_undated else df.filter(isnotnull(timestamp))
    return filtered_df.withColumns({"year": year(utc_date), "month": month(utc_date)})
