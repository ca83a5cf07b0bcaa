"""Test helper for detecting DataFrame recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf


class RowCounter:
    """Count rows evaluated in instrumented DataFrames with an accumulator, including recomputed rows."""

    def __init__(self, spark: SparkSession) -> None:
        accumulator = self.total = spark.sparkContext.accumulator(0)
        self._tick = udf(
            lambda: accumulator.add(1) or True, "boolean"
        ).asNondeterministic()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.filter(self._tick())
