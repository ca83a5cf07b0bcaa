"""Register a lake's tables in the Spark catalog so that any session can read them without this library."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from tierline.functions.columns import quote
from tierline.plans.lake import LAYERS, Lake
from tierline.plans.maintenance import Retention
from tierline.sources.files import HadoopFileSystem
from tierline.sources.table import COMMIT_VERSION, KIND, PARTITION, Snapshot, Table


@dataclass(frozen=True)
class LayerSchemas:
    """The catalog schemas, named ``<catalog>.<layer>_<name>``, that expose the tables of ``lake``."""

    lake: Lake
    name: str
    catalog: str = "spark_catalog"
    retention: Retention = Retention()

    def schema(self, layer: str) -> str:
        return f"{quote(self.catalog)}.{quote(f'{layer}_{self.name}')}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{quote(name)}"

    def create_schema(self, layer: str) -> None:
        """Create a schema if it does not exist, with its layer and any retention period as properties."""
        properties = {"layer": layer} | (
            {"retention": f"{self.retention.days(layer)}_days"}
            if layer in LAYERS
            else {}
        )
        properties_sql = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        )
        location = HadoopFileSystem(self.lake.spark, self.lake.root).address(
            f"{self.lake.root}/schemas/{layer}_{self.name}"
        )
        self.lake.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema(layer)} LOCATION {_quote_literal(location)} WITH DBPROPERTIES ({properties_sql})"
        )

    def publish(self) -> None:
        """Publish the latest version of every table to the catalog without copying data.

        Commit folders are registered as partitions of an external Parquet table. A view selects the
        active ones, so readers switch versions atomically and never see superseded rows.
        """
        for layer in LAYERS:
            self.create_schema(layer)
            for name, table in self.lake.tables(layer).items():
                self._publish(layer, name, table)

    def _publish(self, layer: str, name: str, table: Table) -> None:
        snapshot = table.snapshot()
        # Sessions cache table schemas, so each schema version gets its own external table.
        schema_hash = hashlib.sha256(
            f"{snapshot.table_id} {snapshot.schema.json()}".encode()
        ).hexdigest()[:8]
        external_table = self.table(layer, f"{name}_files_{schema_hash}")
        self._register_folders(external_table, snapshot)
        active_partitions = (
            ", ".join(
                _quote_literal("/".join(map(str, folder)))
                for folder in snapshot.folders
            )
            or "NULL"
        )
        self.lake.spark.sql(
            f"""CREATE OR REPLACE VIEW {self.table(layer, name)} AS
            SELECT {", ".join(map(quote, snapshot.schema.names))} FROM {external_table}
            WHERE concat_ws('/', {COMMIT_VERSION}, {KIND}, {PARTITION}) IN ({active_partitions})"""
        )

    def _register_folders(self, external_table: str, snapshot: Snapshot) -> None:
        spark = self.lake.spark
        location = snapshot.table.files.address(snapshot.home)
        spark.sql(
            f"""CREATE EXTERNAL TABLE IF NOT EXISTS {external_table} ({snapshot.schema.toDDL()}) USING parquet
            PARTITIONED BY ({COMMIT_VERSION} bigint, {KIND} string, {PARTITION} bigint) LOCATION {_quote_literal(location)}"""
        )
        spec_template = (
            f"({COMMIT_VERSION} = {{}}, {KIND} = '{{}}', {PARTITION} = {{}})"
        )
        partitions = [
            f"PARTITION {spec_template.format(*folder)} LOCATION {_quote_literal(f'{location}/{folder.path}')}"
            for folder in snapshot.folders
        ]
        if partitions:
            spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partitions)}"
            )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
