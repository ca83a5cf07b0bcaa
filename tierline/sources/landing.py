"""Batch exports to the landing zone: ``<landing root>/<table>/batch_NN.<format>/``.

Each batch is written to a staging directory and then moved into place, so ingestion never sees a partial batch.
JSON part files are gzipped JSON Lines, ``*.json.gz``; ingestion reads both uncompressed and gzipped files.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import regexp_extract

from tierline.runtime import run_in_parallel
from tierline.sources.files import STAGED_WRITE_OPTIONS, HadoopFileSystem

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Writer options that let every value round-trip through a text format without loss.
_LOSSLESS_WRITE_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# JSON repeats every field name on every line, so it compresses well even at the fastest gzip level.
# Gzip files are not splittable and must each be read by a single task, so cap the records per file.
_COMPRESSED_WRITE_OPTIONS = {
    "json": {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": "250000",
    }
}


def get_batch_path(table_dir: str, batch_no: int, data_format: str = "json") -> str:
    return f"{table_dir}/batch_{batch_no:02d}.{data_format}"


def extract_batch_number(file_path: Column) -> Column:
    """Extract the batch number from a landing file's path."""
    return regexp_extract(file_path, r".*/batch_(-?\d+)\.\w+/", 1).try_cast("int")


def export_batch(
    df: DataFrame, table_dir: str, batch_no: int = 0, data_format: str = "json"
) -> str:
    """Write ``df`` to the landing zone as one batch directory and return its path.

    An earlier export of the same batch is replaced once the new one is complete. It is archived under
    ``_replaced`` in the landing root, which ingestion does not scan.
    """
    fs = HadoopFileSystem(df.sparkSession, table_dir)
    staging_path = generate_scratch_path(table_dir, "_staging")
    target_path = get_batch_path(table_dir, batch_no, data_format)
    create_lossless_writer(df, data_format).save(staging_path)
    if fs.exists(target_path):
        fs.move_folder(
            target_path,
            get_batch_path(
                generate_scratch_path(table_dir, "_replaced"), batch_no, data_format
            ),
        )
    fs.move_folder(staging_path, target_path)
    return target_path


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    landing_root: str,
    batch_no: int = 0,
    data_format: str = "json",
) -> dict[str, str]:
    """Export each table in full to its own landing directory and return the batch paths by table name."""

    def export_table(name: str) -> str:
        return export_batch(
            tables[name], f"{landing_root}/{name}", batch_no, data_format
        )

    return dict(zip(tables, run_in_parallel(spark, export_table, tables), strict=True))


def create_lossless_writer(df: DataFrame, data_format: str) -> DataFrameWriter:
    options = (
        STAGED_WRITE_OPTIONS
        | _LOSSLESS_WRITE_OPTIONS.get(data_format, {})
        | _COMPRESSED_WRITE_OPTIONS.get(data_format, {})
    )
    return df.write.format(data_format).options(**options)


def generate_scratch_path(table_dir: str, subdir: str) -> str:
    """Return a unique path under the landing root that ingestion does not scan."""
    root, table = posixpath.split(table_dir.rstrip("/"))
    return posixpath.join(root, subdir, f"{table}-{uuid.uuid4().hex}")
