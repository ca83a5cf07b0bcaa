"""Skew-resistant joins and aggregations that salt hot keys to keep tasks balanced."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    StructType,
)

from tierline.functions.columns import quote

# Keys with more than this share of the rows are salted across tasks.
HOT_KEY_SHARE = 0.001

SALT = "_salt"

# Target uncompressed input size for a task that holds several copies of its rows in memory.
TASK_BYTES = 16 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, or a negative value if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def row_bytes(schema: StructType) -> Column:
    """Return an expression for uncompressed row size: 8 bytes per column plus the size of variable-length values."""
    terms = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({quote(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            terms.append(f"coalesce(octet_length(to_json({quote(field.name)})), 0)")
    return expr(" + ".join(terms))


def measure_bytes(rows: DataFrame) -> int:
    """Return the total uncompressed size of ``rows`` in bytes. Requires a full scan."""
    return rows.agg(F.sum(row_bytes(rows.schema))).collect()[0][0] or 0


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count that limits each task to about ``TASK_BYTES`` while using every core."""
    return max(
        math.ceil(measure_bytes(rows) / TASK_BYTES),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the measured size of ``rows`` is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(rows.sparkSession)
    return threshold >= 0 and measure_bytes(rows) <= threshold


@dataclass(frozen=True)
class Dimension:
    """A dimension table with few ``rows`` per key, for joining to facts whose join keys may be skewed or null.

    If ``is_small`` is set, it is broadcast. Otherwise hot keys are salted across all tasks, and only
    the dimension rows for those keys are replicated. ``nulls_match`` enables null-safe key equality.
    """

    rows: DataFrame
    keys: Sequence[str]
    is_small: bool
    nulls_match: bool = False

    @classmethod
    def measured(cls, rows: DataFrame, keys: Sequence[str]) -> Dimension:
        """Create a dimension, measuring the size of ``rows`` once for reuse across joins."""
        return cls(rows, keys, fits_broadcast(rows))

    def join(
        self,
        facts: DataFrame,
        how: str = "left",
        condition: Column | None = None,
        skew_of: DataFrame | None = None,
        reduced: bool = False,
    ) -> DataFrame:
        """Join ``facts`` to this dimension with a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join.

        ``skew_of`` is a cheaper DataFrame with the same key values, used to detect hot keys.
        Set ``reduced`` to skip hot key detection when the facts already have few rows per key.
        """
        if self.is_small:
            dimension_df, join_keys = broadcast(self.rows), self.keys
        elif reduced:
            dimension_df, join_keys = self.rows, self.keys
        else:
            is_hot = _hot_key_predicate(
                facts if skew_of is None else skew_of, self.keys
            )
            num_salts = get_shuffle_partitions(facts.sparkSession)
            facts = facts.withColumn(
                SALT,
                when(
                    is_hot, pmod(_deterministic_salt(facts, self.keys), num_salts)
                ).otherwise(0),
            )
            all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
            dimension_df, join_keys = self.rows.withColumn(SALT, explode(all_salts)), [
                *self.keys,
                SALT,
            ]
        key_aliases = {key: f"_dimension_{key}" for key in join_keys}
        equality_op = "<=>" if self.nulls_match else "="
        join_conditions = [
            expr(f"{quote(key)} {equality_op} {quote(alias)}")
            for key, alias in key_aliases.items()
        ]
        if condition is not None:
            join_conditions.append(condition)
        return facts.join(
            dimension_df.withColumnsRenamed(key_aliases), join_conditions, how
        ).drop(SALT, *key_aliases.values())


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a dimension table through a single-use ``Dimension``."""
    return Dimension.measured(dimension, keys).join(facts, how)


def join_dimensions(
    facts: DataFrame, dimensions: Iterable[Dimension], skew_of: DataFrame | None = None
) -> DataFrame:
    """Left join all ``dimensions``. Their columns are null where a fact's join key is null or unmatched."""
    enriched_df = facts
    for dimension in dimensions:
        enriched_df = dimension.join(
            enriched_df, skew_of=facts if skew_of is None else skew_of
        )
    return enriched_df


def enrich_records(
    records_df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[Dimension],
    skew_of: DataFrame,
) -> DataFrame:
    """Apply ``join_dimensions`` to records that were just reduced to one row per non-null key.

    Only the key columns are shuffled to join large dimensions, so the full records keep their
    partitioning. Hot keys are detected in ``skew_of``, such as the input to that reduction.
    """
    if all(dimension.is_small for dimension in dimensions):
        return join_dimensions(records_df, dimensions)
    foreign_keys = sorted(
        {key for dimension in dimensions for key in dimension.keys}
        & set(records_df.columns) - set(keys)
    )
    lookup_df = join_dimensions(
        records_df.select(*map(quote, [*keys, *foreign_keys])), dimensions, skew_of
    ).drop(*foreign_keys)
    enriched_df = records_df.join(lookup_df.hint("merge"), list(keys), "left")
    return enriched_df.select(
        *map(quote, dict.fromkeys([*records_df.columns, *lookup_df.columns]))
    )


def _hot_key_predicate(facts: DataFrame, keys: Sequence[str]) -> Column:
    dtypes = dict(facts.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({quote(key)} AS {dtypes[key]})' for key in keys)})"
    # A single pass with no shuffle returns at most 1 / HOT_KEY_SHARE hashes, including those of all hot keys.
    hashes = (
        facts.selectExpr(f"{key_hash} AS key")
        .freqItems(["key"], HOT_KEY_SHARE)
        .collect()[0][0]
    )
    return expr(f"{key_hash} IN ({', '.join(map(str, hashes))})" if hashes else "false")


def _deterministic_salt(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that varies within a key and, unlike a random salt, is stable across task retries.

    Two integer columns are cheap to read, and the input partition ID separates even exact duplicates.
    Floating-point columns are avoided, since a recomputed sum may differ in its last bit.
    """
    integer_cols = [
        f.name
        for f in facts.schema
        if isinstance(f.dataType, IntegralType) and f.name not in keys
    ]
    return F.hash(spark_partition_id(), *map(quote, integer_cols[:2]))


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, tuple[Callable[[Column | str], Column], Column]],
    spread_by: str,
) -> DataFrame:
    """Add aggregates like a window over the non-null ``keys``, without sending a whole group to one task.

    ``aggregations`` maps each new column to ``F.min``, ``F.max`` or ``F.sum`` and its input
    expression. Groups are salted on ``spread_by``, a column that varies within each group, and
    aggregated in two phases; only the partial aggregates are combined in a single task.
    """
    salted_df = rows.withColumn(
        SALT,
        expr(
            f"pmod(xxhash64({quote(spread_by)}), {get_shuffle_partitions(rows.sparkSession)})"
        ),
    )
    partial_df = salted_df.groupBy(*keys, SALT).agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()]
    )
    window = Window.partitionBy(*keys)
    totals_df = partial_df.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregations.items()}
    )
    return salted_df.join(totals_df, [*keys, SALT]).drop(SALT)
