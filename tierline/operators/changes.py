"""Row-level change data capture (CDC): ``insert``, ``delete``, ``update_preimage`` and ``update_postimage``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
    try_element_at,
    when,
)

from tierline.functions.columns import quote, record
from tierline.operators.dedupe import Versioning
from tierline.sources.table import CHANGE_TYPE

ROW_CHANGED = "NOT before <=> after"

# Takes "before" or "after" and returns a SQL predicate for whether that row image is visible in the change feed.
LiveRowPredicate = Callable[[str], str]


def _is_present(image: str) -> str:
    return f"{image} IS NOT NULL"


def join_before_after(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], null_keys: bool = True
) -> DataFrame:
    """Full outer join on ``keys``, returning the rows as ``before`` and ``after`` structs, null where unmatched.

    If ``null_keys`` is false, the join uses plain rather than null-safe equality, which avoids
    reshuffling a side that was just aggregated by the join keys.
    """
    if old_df.dtypes != new_df.dtypes:
        empty_df = old_df.unionByName(new_df, allowMissingColumns=True).limit(0)
        old_df, new_df = (
            empty_df.unionByName(df, allowMissingColumns=True)
            for df in (old_df, new_df)
        )
    before_df, after_df = (
        df.selectExpr(
            f"struct(*) AS {image}",
            *[f"{quote(key)} AS {image}_key{n}" for n, key in enumerate(keys)],
        )
        for image, df in (("before", old_df), ("after", new_df))
    )
    equality_op = "<=>" if null_keys else "="
    join_condition = " AND ".join(
        f"before_key{n} {equality_op} after_key{n}" for n in range(len(keys))
    )
    return before_df.join(after_df, expr(join_condition), "full").select(
        "before", "after"
    )


def to_change_rows(
    pairs_df: DataFrame,
    keep: Sequence[str] = (),
    is_live: LiveRowPredicate = _is_present,
) -> DataFrame:
    """Explode ``before`` and ``after`` pairs into change rows, with the ``keep`` columns first."""
    before_type, after_type = _change_types_sql(is_live)
    images_df = pairs_df.selectExpr(
        *keep, _explode_images_sql({"before": before_type, "after": after_type})
    )
    return images_df.filter(f"{CHANGE_TYPE} IS NOT NULL").select(
        *keep, "_image.*", CHANGE_TYPE
    )


def resolve_changes(
    pairs_df: DataFrame,
    change_condition: str,
    change_feed: bool,
    is_live: LiveRowPredicate = _is_present,
) -> DataFrame:
    """Return rows for ``Snapshot.replace``: ``after`` where the SQL ``change_condition`` holds, else ``before``."""
    flagged_df = pairs_df.selectExpr("*", f"{change_condition} AS _changed")
    current_image = "IF(_changed, after, before)"
    if not change_feed:
        return (
            flagged_df.selectExpr(f"{current_image} AS _image")
            .filter("_image IS NOT NULL")
            .select("_image.*")
        )
    before_type, after_type = _change_types_sql(is_live)
    preimage = f"IF(_changed AND {is_live('before')}, before, NULL)"
    images_df = flagged_df.selectExpr(
        _explode_images_sql(
            {current_image: f"IF(_changed, {after_type}, NULL)", preimage: before_type}
        )
    )
    return images_df.filter("_image IS NOT NULL").select("_image.*", CHANGE_TYPE)


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes from snapshot ``old_df`` to ``new_df``, using null-safe equality for keys and values."""
    return to_change_rows(join_before_after(old_df, new_df, keys).filter(ROW_CHANGED))


def _change_types_sql(is_live: LiveRowPredicate) -> tuple[str, str]:
    """Build SQL for the change types of ``before`` and ``after``. Each is null if its image is not a live row."""
    before_is_live = is_live("before")
    after_is_live = is_live("after")
    return (
        f"IF({before_is_live}, IF({after_is_live}, 'update_preimage', 'delete'), NULL)",
        f"IF({after_is_live}, IF({before_is_live}, 'update_postimage', 'insert'), NULL)",
    )


def _explode_images_sql(change_types: Mapping[str, str]) -> str:
    """Build SQL that emits one row per ``_image`` with its change type. Both are given as SQL expressions."""
    structs = [
        f"struct({image} AS _image, {change_type} AS {CHANGE_TYPE})"
        for image, change_type in change_types.items()
    ]
    return f"inline(array({', '.join(structs)}))"


def derive_changes_from_log(
    log_df: DataFrame, versioning: Versioning, batch_col: str
) -> DataFrame:
    """Compute, in a single pass, the change feed that applying ``log_df`` batch by batch would produce.

    The log is first deduplicated to one row per key and batch, so each key's window partition is
    bounded by the number of batches.
    """
    image = struct(
        *[
            quote(name)
            for name in dict.fromkeys([*versioning.order, *log_df.columns])
            if name != batch_col
        ]
    )
    preceding_window = (
        Window.partitionBy(*versioning.keys)
        .orderBy(batch_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs_df = versioning.latest(log_df, within=[batch_col]).select(
        batch_col,
        F.max(image).over(preceding_window).alias("before"),
        image.alias("after"),
    )
    effective_df = pairs_df.filter(versioning.supersedes("after", "before"))
    return to_change_rows(effective_df, keep=[batch_col], is_live=versioning.is_live)


def list_extract_dates(extracts_df: DataFrame, date_col: str) -> list:
    """Return the distinct dates of the full extracts in ascending order."""
    return sorted(row[0] for row in extracts_df.select(date_col).distinct().collect())


def diff_extracts(
    extracts_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Diff all consecutive full extracts with a single shuffle, dating each change by the newer extract.

    Keys must be unique per extract, which bounds the window partitions. Each row yields its own insert
    or update, plus a delete if its key is missing from the next extract.
    """
    dates = list_extract_dates(extracts_df, date_col)
    date_type = extracts_df.schema[date_col].dataType.simpleString()
    next_date_map = create_map(
        *[lit(date) for pair in zip(dates, dates[1:]) for date in pair]
    )
    rows_df = extracts_df.select(
        *keys,
        date_col,
        try_element_at(
            next_date_map.cast(f"map<{date_type},{date_type}>"), col(date_col)
        ).alias("_next_extract"),
        struct(
            *[quote(name) for name in extracts_df.columns if name != date_col]
        ).alias("_row"),
    )
    date = col(date_col)
    next_date = col("_next_extract")
    row = col("_row")
    key_window = Window.partitionBy(*keys).orderBy(date_col)
    windowed_df = rows_df.withColumns(
        {
            "_previous": when(
                lag(next_date).over(key_window) == date, lag(row).over(key_window)
            ),
            "_leaving": when(~lead(date).over(key_window).eqNullSafe(next_date), row),
        }
    )
    upsert_pair = record(date=date, before=col("_previous"), after=row)
    delete_pair = record(date=next_date, before=col("_leaving"), after=lit(None))
    pairs_df = windowed_df.select(
        inline(array(upsert_pair, delete_pair))
    ).withColumnRenamed("date", date_col)
    return to_change_rows(pairs_df.filter(ROW_CHANGED), keep=[date_col])
