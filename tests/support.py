"""Test helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tierline.functions.columns import as_schema

# On tiny tables the optimising JIT compiler costs more than it saves, and Hadoop spawns a process for every file.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK"


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers in each test."""
    spark_schema = as_schema(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def to_multiset(df: DataFrame, *exprs: str) -> Counter:
    """Collect ``df`` as a multiset of tuples, selecting the SQL expressions ``exprs`` if given."""
    return Counter(
        tuple(row) for row in (df.selectExpr(*exprs) if exprs else df).collect()
    )


def write_landing_file(
    landing_dir: Path | str, relative_path: str, *lines: str
) -> None:
    """Write a text file under a landing directory."""
    path = Path(landing_dir) / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def collect_plan_metrics(df: DataFrame, node_name: str, metric_name: str) -> list[int]:
    """Execute ``df`` with AQE disabled and return the given metric for each plan node named ``node_name``."""

    def collect_metrics(plan) -> list[int]:
        node_values = (
            [plan.metrics().apply(metric_name).value()]
            if plan.nodeName() == node_name
            else []
        )
        children = plan.children()
        return node_values + [
            value
            for i in range(children.size())
            for value in collect_metrics(children.apply(i))
        ]

    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        return collect_metrics(execution.executedPlan())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in (path.stem for path in Path(data_dir).glob("*.parquet")):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_equals_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` matches the DuckDB query in column names, order, types and data.

    Row order is ignored, and doubles are compared to nine significant digits.
    """
    actual = _cast_temporal_to_int(result_df.toArrow())
    expected = _cast_temporal_to_int(run_sql(data_dir, sql))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def _cast_temporal_to_int(table: pa.Table) -> pa.Table:
    """Cast timestamp and date columns to integers, since Python's datetime types end at year 9999."""
    columns = {}
    for name, values in zip(table.schema.names, table.columns):
        if pa.types.is_timestamp(values.type):
            columns[f"{name} timestamp"] = values.cast(pa.int64())
        elif pa.types.is_date(values.type):
            columns[f"{name} date"] = values.cast(pa.int32())
        else:
            columns[name] = values
    return pa.table(columns)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
