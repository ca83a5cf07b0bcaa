"""SparkSession creation and default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that only affect performance and can be changed at runtime.
_DEFAULT_SPARK_CONF = {
    # Reads use explicit partition paths; listing a few hundred is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keeps writes parallel for small incremental loads that touch many partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Lets adaptive query execution size the partitions of cached results too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library defaults without overriding explicitly configured settings."""
    for key, value in _DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session in UTC. Master, memory and shuffle partitions come from ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.app.name": "tierline",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every column expression slows plan building severalfold.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Incremental jobs run the same plans repeatedly; these settings let them reuse the codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return configure_session(
        SparkSession.builder.config(map={**defaults, **(settings or {})}).getOrCreate()
    )
