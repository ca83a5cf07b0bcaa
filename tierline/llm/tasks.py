"""Helpers for running this package's NumPy kernels in Spark tasks, on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tierline.functions.columns import as_schema
from tierline.runtime import new_work_folder
from tierline.sources.files import HadoopFileSystem

# Text is processed in slices of this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

# Takes one Arrow array per input and yields tuples of result arrays for consecutive rows.
Kernel = Callable[..., Iterator[tuple]]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _contexts_with_package:
        path = f"{new_work_folder(spark)}.zip"
        HadoopFileSystem(spark, path).write_bytes(path, _build_package_archive())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


def _build_package_archive() -> bytes:
    package_dir = Path(__file__).parent.parent
    buffer = io.BytesIO()
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def apply_arrow_udf(
    spark: SparkSession, kernel: Kernel, schema: str, *inputs: Column | str
) -> Column:
    """Apply ``kernel`` to ``inputs`` as an Arrow UDF and return a struct column matching ``schema``."""
    prepare(spark)
    return_type = as_schema(schema)
    field_names = return_type.names

    def apply(*columns: pa.Array) -> pa.Array:
        # Arrow would otherwise retain the peak memory of earlier batches and stages for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(results, field_names)
                for results in kernel(*columns)
            ]
        )

    return arrow_udf(apply, return_type)(*inputs)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of ``struct`` into top-level columns, replacing existing columns with the same names."""
    temp_col = "_" * (max(map(len, df.columns)) + 1)
    with_struct = df.withColumn(temp_col, struct)
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_arrow_udf_columns(
    df: DataFrame, kernel: Kernel, schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the output fields of ``apply_arrow_udf`` to ``df`` as columns, without a shuffle."""
    return with_struct_fields(
        df, apply_arrow_udf(df.sparkSession, kernel, schema, *inputs)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` after making this package available on the executors."""
    prepare(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most ``max_size``; a larger row gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``; a larger text gets its own slice."""
    return slice_by_size(np.diff(flatten_values(texts)[1]) + ROW_BYTES, max_bytes)


def flatten_values(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into a ``dtype`` vector and row offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``flat`` at ``offsets`` into an Arrow binary array. This is the inverse of ``flatten_values``."""
    data = np.ascontiguousarray(flat[offsets[0] : offsets[-1]])
    byte_offsets = (offsets - offsets[0]).astype(np.int64) * flat.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(
    flat: np.ndarray | pa.Array, offsets: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Split ``flat`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat, mask=null_mask)


def matrix_rows(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the sizes of consecutive groups."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
