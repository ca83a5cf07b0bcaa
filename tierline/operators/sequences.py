"""Skew-resistant sequence and sessionization operations that avoid sending all rows of a key to one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    expr,
    floor,
    isnotnull,
    lag,
    struct,
    unix_seconds,
)

from tierline.functions.columns import quote
from tierline.operators.skew import get_shuffle_partitions

# Number of time slots per bucket when joining existing sessions to new partial sessions.
_SLOTS_PER_BUCKET = 48


def pair_consecutive_rows(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Pair each key's consecutive distinct rows, ordered by numeric ``order_col``, as ``earlier`` and ``later`` structs.

    Rows are split into roughly equal-sized buckets by ``order_col`` and paired within each bucket.
    Pairs that cross a bucket boundary are built from only the first and last row of each bucket.
    """
    row_struct = struct(
        order_col, *[quote(name) for name in df.columns if name not in (key, order_col)]
    )
    bucketed_df = (
        _build_bucketizer(df, order_col)
        .transform(df.distinct())
        .select(key, "_chunk", row_struct.alias("later"))
    )
    bucket_window = Window.partitionBy(key, "_chunk").orderBy(f"later.{order_col}")
    inner_pairs_df = bucketed_df.select(
        key, lag("later").over(bucket_window).alias("earlier"), "later"
    )
    boundaries_df = bucketed_df.groupBy(key, "_chunk").agg(
        F.min("later").alias("later"), F.max("later").alias("last")
    )
    key_window = Window.partitionBy(key).orderBy("_chunk")
    boundary_pairs_df = boundaries_df.select(
        key, lag("last").over(key_window).alias("earlier"), "later"
    )
    return inner_pairs_df.union(boundary_pairs_df).filter(isnotnull("earlier"))


def _build_bucketizer(df: DataFrame, order_col: str) -> Bucketizer:
    num_buckets = max(2, get_shuffle_partitions(df.sparkSession))
    quantiles = df.approxQuantile(
        order_col, [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    ) or [0.0]
    return Bucketizer(
        splits=[-math.inf, *sorted(set(quantiles)), math.inf],
        inputCol=order_col,
        outputCol="_chunk",
    )


def build_partial_sessions(
    df: DataFrame,
    key: str,
    timestamp_col: str,
    gap_seconds: int,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate rows by key and time slot of ``gap_seconds``. Rows in the same slot belong to the same session."""
    slot = floor(unix_seconds(timestamp_col) / gap_seconds).alias("_slot")
    bounds = F.min(timestamp_col).alias("session_start"), F.max(timestamp_col).alias(
        "session_end"
    )
    return (
        df.dropna(subset=[key, timestamp_col])
        .groupBy(key, slot)
        .agg(*bounds, *agg_exprs)
        .drop("_slot")
    )


def find_adjacent_sessions(
    sessions_df: DataFrame, partial_sessions_df: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Return the sessions within ``gap_seconds`` of a partial session with the same key.

    The join is on key and time bucket, so neither a hot key nor a single old partial session pulls in
    all intervening sessions.
    """

    def explode_time_buckets(
        df: DataFrame, start_expr: str, end_expr: str
    ) -> DataFrame:
        first_bucket, last_bucket = (
            f"floor({bound} / {gap_seconds * _SLOTS_PER_BUCKET})"
            for bound in (start_expr, end_expr)
        )
        return df.withColumn(
            "_stretch", expr(f"explode(sequence({first_bucket}, {last_bucket}))")
        )

    start = "unix_seconds(session_start)"
    end = "unix_seconds(session_end)"
    ranges_df = partial_sessions_df.selectExpr(
        key, f"{start} - {gap_seconds}", f"{end} + {gap_seconds}"
    ).toDF("_key", "_from", "_to")
    bucketed_ranges_df = explode_time_buckets(
        ranges_df, "_from", "_to"
    ).withColumnRenamed("_stretch", "_reached")
    is_adjacent = expr(
        f"{key} = _key AND _stretch = _reached AND {end} >= _from AND {start} <= _to"
    )
    return (
        explode_time_buckets(sessions_df, start, end)
        .join(bucketed_ranges_df, is_adjacent, "left_semi")
        .drop("_stretch")
        .distinct()
    )


def merge_sessions(
    sessions_df: DataFrame, key: str, gap_seconds: int, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Merge each key's partial and existing sessions that are at most ``gap_seconds`` apart.

    A key has at most one partial and one existing session starting in each time slot, so the size of
    its window partition depends on the time span rather than the row count.
    """
    window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max(unix_seconds("session_end")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions_df.withColumn(
        "_after_gap", unix_seconds("session_start") - max_previous_end > gap_seconds
    )
    numbered_df = flagged_df.withColumn("_session", count_if("_after_gap").over(window))
    bounds = F.min("session_start").alias("session_start"), F.max("session_end").alias(
        "session_end"
    )
    return (
        numbered_df.groupBy(key, "_session").agg(*bounds, *agg_exprs).drop("_session")
    )
