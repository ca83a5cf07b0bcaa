"""Deduplication of redelivered and corrected rows.

All deduplication uses aggregations, so each task partially aggregates its rows before the shuffle
and a hot key with many versions does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from tierline.functions.columns import any_null, quote


@dataclass(frozen=True)
class Versioning:
    """Rules for identifying a feed's records and ordering their versions.

    Attributes:
        keys: Columns that identify a record. Rows with a null key do not belong to any record.
        order: Ordering columns. The greatest row is the latest; nulls sort first and strings by code point.
        deleted: Boolean column that marks a row as a tombstone for its record.
    """

    keys: Sequence[str]
    order: Sequence[str]
    deleted: str | None = None

    def keyed(self, df: DataFrame) -> DataFrame:
        return df.filter(~any_null(self.keys))

    def unkeyed(self, df: DataFrame) -> DataFrame:
        return df.filter(any_null(self.keys))

    def latest(
        self, df: DataFrame, within: Sequence[str] = (), count_as: str | None = None
    ) -> DataFrame:
        """Return the latest row per key and any ``within`` columns. The remaining columns break ties, in order."""
        group_cols = [*self.keys, *within]
        sort_cols = [
            name
            for name in dict.fromkeys([*self.order, *df.columns])
            if name not in group_cols
        ]
        count_cols = [count_as] if count_as else []
        latest_df = (
            self.keyed(df)
            .groupBy(*map(quote, group_cols))
            .agg(
                F.max(struct(*map(quote, sort_cols))).alias("_winner"),
                *[count("*").alias(name) for name in count_cols],
            )
        )
        output_cols = [
            quote(name) if name in group_cols else f"_winner.{quote(name)}"
            for name in df.columns
        ]
        return latest_df.select(*output_cols, *count_cols)

    def latest_through(self, df: DataFrame, last_col: str) -> DataFrame:
        """Apply ``latest`` to just the keys and ordering columns through ``last_col``; later ones cannot affect them."""
        order_cols = self.order[: self.order.index(last_col) + 1]
        return Versioning(self.keys, order_cols).latest(
            df.select(*self.keys, *order_cols)
        )

    def live(self, df: DataFrame) -> DataFrame:
        """Filter out tombstones."""
        return df.filter(f"{quote(self.deleted)} IS NOT TRUE") if self.deleted else df

    def is_live(self, image: str) -> str:
        """Build a SQL predicate for whether the struct column ``image`` is non-null and not a tombstone."""
        not_null_sql = f"{image} IS NOT NULL"
        return (
            f"{not_null_sql} AND {image}.{quote(self.deleted)} IS NOT TRUE"
            if self.deleted
            else not_null_sql
        )

    def supersedes(self, new: str, old: str) -> str:
        """Build a SQL predicate for whether the struct column ``new`` supersedes ``old``. Either may be null."""
        new_sort_key, old_sort_key = (
            ", ".join(f"{image}.{quote(name)}" for name in self.order)
            for image in (new, old)
        )
        return f"{new} IS NOT NULL AND ({old} IS NULL OR struct({new_sort_key}) > struct({old_sort_key}))"


def keep_latest(df: DataFrame, versioning: Versioning, count_as: str) -> DataFrame:
    """Return the latest row per key, with the key's row count in ``count_as``. All rows with a null key are kept."""
    null_key_df = versioning.unkeyed(df).withColumn(count_as, lit(1).cast("bigint"))
    return versioning.latest(df, count_as=count_as).unionByName(null_key_df)


def collapse_duplicates(
    df: DataFrame, batch_col: str, ignored: Sequence[str]
) -> DataFrame:
    """Deduplicate on all columns except ``batch_col`` and ``ignored``, adding the first batch and a ``copies`` count."""
    dedupe_cols = [
        quote(name) for name in df.columns if name != batch_col and name not in ignored
    ]
    return df.groupBy(*dedupe_cols).agg(
        F.min(batch_col).alias(f"first_{batch_col}"), count("*").alias("copies")
    )
