"""Approximate aggregations whose state size does not grow with the input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from tierline.functions.columns import column
from tierline.runtime import run_in_parallel

# 2**14 registers: about 8 kB per sketch and a standard error of 0.8%.
DISTINCT_PRECISION = 14

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2_000


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact ``row_count`` and a HyperLogLog ``sketch`` of the distinct ``value_col`` values per key."""
    sketch = hll_sketch_agg(value_col, DISTINCT_PRECISION).alias("sketch")
    return df.groupBy(*keys).agg(count("*").alias("row_count"), sketch)


def sketch_union_aggregates() -> list[Column]:
    """Return aggregate expressions that merge ``build_distinct_sketches`` output into coarser groups."""
    return [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    ]


def roll_up_distinct(
    sketches_df: DataFrame, keys: Sequence[str], estimate_col: str
) -> DataFrame:
    """Estimate distinct counts from the stored sketches for every prefix of ``keys``, including the grand total."""
    level_dfs = [
        sketches_df.groupBy(*keys[:depth]).agg(*sketch_union_aggregates())
        for depth in range(len(keys))
    ]
    rollup_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        level_dfs,
        sketches_df,
    )
    return rollup_df.select(
        *keys, "row_count", hll_sketch_estimate("sketch").alias(estimate_col)
    )


def summarize_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact ``count``, ``min`` and ``max`` and the named approximate quantiles per key, ignoring nulls."""
    summary_df = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys)
        .agg(
            count("*").alias("count"),
            F.min(value_col).alias("min"),
            F.max(value_col).alias("max"),
            percentile_approx(
                value_col, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("_quantiles"),
        )
    )
    return summary_df.withColumns(
        {name: get("_quantiles", i) for i, name in enumerate(quantiles)}
    ).drop("_quantiles")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values that occur in at least ``min_share`` of each column's non-null rows, with their counts.

    A Misra-Gries pass finds at most ``2 / min_share`` candidates and a second pass counts only those,
    which avoids shuffling the column's values.
    """

    def find_frequent_values(name: str) -> DataFrame:
        non_null_df = df.select(column(name).alias("value")).dropna()
        candidates = non_null_df.freqItems(["value"], min_share / 2).collect()[0][0]
        candidate = when(col("value").isin(candidates), col("value")).alias("key_value")
        counts_df = non_null_df.groupBy(candidate).agg(count("*").alias("approx_rows"))
        totals_df = counts_df.agg(
            collect_list(struct("*")).alias("counts"),
            F.sum("approx_rows").alias("filled_rows"),
        )
        exploded_df = totals_df.select(
            lit(name).alias("column_name"), inline("counts"), "filled_rows"
        )
        return exploded_df.filter(
            isnotnull("key_value")
            & (col("approx_rows") / col("filled_rows") >= min_share)
        )

    return reduce(
        DataFrame.union, run_in_parallel(df.sparkSession, find_frequent_values, columns)
    )
