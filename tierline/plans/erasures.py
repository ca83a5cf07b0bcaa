"""Track erased keys so that rebuilds and late-arriving data cannot reintroduce erased rows.

Only hashes of the keys are stored. They are kept outside the table's generations, so they survive a drop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, struct, to_json

from tierline.functions.columns import any_null, column, quote
from tierline.operators.skew import join_dimension
from tierline.sources.table import CommitMetadata, Table

_ERASED_KEY = "_erased_key"


def record_erasure(table: Table, keys_df: DataFrame) -> None:
    """Record erased keys so that rows matching ``keys_df`` on all its columns are excluded from ``table``."""
    schema = table.snapshot().schema
    key_cols = sorted(keys_df.columns)
    typed_df = keys_df.select(
        *[column(name).try_cast(schema[name].dataType).alias(name) for name in key_cols]
    )
    hashes_df = (
        typed_df.filter(~any_null(key_cols))
        .select(_hash_columns(key_cols).alias(_ERASED_KEY))
        .distinct()
    )
    _get_erased_keys_table(table).append(
        hashes_df, CommitMetadata(facts={",".join(key_cols): key_cols})
    )


def has_erasures(table: Table) -> bool:
    """Return whether any erasures have been recorded for ``table``."""
    return _get_erased_keys_table(table).exists()


def without_erased(df: DataFrame, table: Table) -> DataFrame:
    """Filter out rows of ``df`` whose keys were erased from ``table``."""
    if not (erased_keys_table := _get_erased_keys_table(table)).exists():
        return df
    snapshot = erased_keys_table.snapshot()
    for key_cols in snapshot.facts.values():
        if set(key_cols) <= set(df.columns):
            hashed_df = df.withColumn(_ERASED_KEY, _hash_columns(key_cols))
            df = join_dimension(
                hashed_df, snapshot.read(), [_ERASED_KEY], "left_anti"
            ).drop(_ERASED_KEY)
    return df


def _get_erased_keys_table(table: Table) -> Table:
    return Table(table.spark, f"{table.path}/erased_keys")


def _hash_columns(columns: Sequence[str]) -> Column:
    return sha2(to_json(struct(*map(quote, columns)), {"timeZone": "UTC"}), 256)
