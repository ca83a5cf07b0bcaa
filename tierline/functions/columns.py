"""Helpers for column references, expressions and schemas."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType


def quote(name: str) -> str:
    """Quote a column name for SQL, since source names may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return col(quote(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def any_null(column_names: Iterable[str]) -> Column:
    """Check whether any of the named columns is null."""
    return any_of(isnull(quote(name)) for name in column_names)


def record(**fields: Column) -> Column:
    """Build a struct from the named fields, preserving their order."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def as_schema(schema: StructType | str) -> StructType:
    """Convert a DDL string to a ``StructType``, or return an existing ``StructType`` unchanged."""
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema) if schema else StructType()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(as_schema(schema)).alias("row"))
        .select("row.*")
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    return df.selectExpr(
        *[
            f"CAST({quote(field.name)} AS {field.dataType.simpleString()}) AS {quote(field.name)}"
            for field in as_schema(schema)
        ]
    )


def get_referenced_columns(
    spark: SparkSession, expressions: Iterable[str]
) -> list[str]:
    """Return the column names referenced by the SQL expressions, using Spark's parser."""
    parsed = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parseExpression(f"struct({', '.join(expressions)})")
    )
    references = parsed.references().iterator().toSeq()
    return sorted(
        {
            references.apply(index).nameParts().head()
            for index in range(references.size())
        }
    )


def with_missing_columns(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Add a null column for each column that the SQL expressions reference but ``df`` lacks."""
    existing = {name.lower() for name in df.columns}
    missing = [
        name
        for name in get_referenced_columns(df.sparkSession, expressions)
        if name.lower() not in existing
    ]
    return df.withColumns(dict.fromkeys(missing, lit(None))) if missing else df


def condition_to_sql(df: DataFrame, condition: Column) -> str:
    """Resolve a condition against ``df`` and serialize it to SQL for storage."""
    return df.filter(condition)._jdf.queryExecution().analyzed().condition().sql()
