"""The folder layout of a lake: a landing zone, three layers of tables, and their checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tierline.functions.columns import quote
from tierline.runtime import new_work_folder
from tierline.session import configure_session
from tierline.sources.files import HadoopFileSystem
from tierline.sources.partitioning import SINGLE_PARTITION
from tierline.sources.table import Table

LAYERS = ("bronze", "silver", "gold")


class Lake:
    """Resolves the lake's paths under ``root``. Folders are created on first write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing_root = f"{self.root}/landing"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake under the session's shared checkpoint folder."""
        return cls(configure_session(spark), new_work_folder(spark))

    def landing(self, name: str) -> str:
        return f"{self.landing_root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(
        self,
        layer: str,
        name: str,
        partitioning: str = SINGLE_PARTITION,
        change_feed: bool = False,
    ) -> Table:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; use one of {LAYERS}")
        return Table(
            self.spark, f"{self.root}/{layer}/{name}", partitioning, change_feed
        )

    def tables(self, layer: str) -> dict[str, Table]:
        """Return the existing tables in a layer, keyed by name."""
        candidates = {
            name: self.table(layer, name)
            for name in HadoopFileSystem(self.spark, self.root).names(
                f"{self.root}/{layer}"
            )
        }
        return {name: table for name, table in candidates.items() if table.exists()}

    def register_views(self) -> None:
        """Register the latest version of every table as a temporary view, such as ``gold_bookings_monthly``."""
        for layer in LAYERS:
            for name, table in self.tables(layer).items():
                table.read().createOrReplaceTempView(quote(f"{layer}_{name}"))
