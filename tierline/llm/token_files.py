"""Read and write token ids as flat binary files that a training data loader can memory-map.

A directory contains shards sorted by ascending ``doc_id``. Each shard has three headerless little-endian files:

    shard-000000.tokens     token ids: uint16 if the vocabulary fits, otherwise uint32
    shard-000000.offsets    uint64: each document's start offset in the shard, followed by the shard's length
    shard-000000.docs       int64: each document's ``doc_id``; the minimum int64 value represents null

The ``manifest`` Parquet table is written last. It records each shard's size, dtype and ``base``,
the total number of tokens in all preceding shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierline.llm.storage import create_output_dir, open_file, published
from tierline.llm.tasks import (
    slice_by_size,
    to_binary_array,
    flatten_values,
    map_batches,
)
from tierline.llm.token_stream import NULL_ID_SENTINEL, RANGE_BYTES, build_token_stream
from tierline.llm.tokenizer import Vocabulary
from tierline.sources.files import HadoopFileSystem, escape_glob

READ_BATCH_TOKENS = 1 << 20


class TokenShard:
    """A memory-mapped shard. ``shard[i]`` returns a view of the i-th document's token ids."""

    def __init__(self, directory: str, shard_id: int, dtype: str) -> None:
        self.tokens = _memory_map_array(
            _get_shard_path(directory, shard_id, "tokens"), dtype
        )
        self.offsets = _memory_map_array(
            _get_shard_path(directory, shard_id, "offsets"), "<u8"
        )
        self.doc_ids = _memory_map_array(
            _get_shard_path(directory, shard_id, "docs"), "<i8"
        )
        if len(self.offsets) != len(self.doc_ids) + 1 or self.offsets[-1] != len(
            self.tokens
        ):
            raise ValueError(
                f"the files of shard {shard_id} in {directory} do not fit together"
            )

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[:-1][index] : self.offsets[1:][index]]


def write_token_files(
    documents: DataFrame,
    directory: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_bytes: int = RANGE_BYTES,
) -> None:
    """Tokenize ``(doc_id, text)`` rows, append ``end_id`` to each and write them to a new or empty ``directory``.

    Each task streams one shard built from about ``shard_bytes`` of text; a retried task writes
    identical bytes. Base offsets are computed as a prefix sum over one row per shard.

    Every row becomes a document, including duplicates; null ids sort first. A null or empty text produces
    only ``end_id``, and an empty input produces an empty manifest. Other columns are ignored.
    """
    directory = create_output_dir(documents.sparkSession, directory)
    stream = build_token_stream(documents, vocabulary, end_id, shard_bytes)
    dtype = stream.dtype

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield _write_shard(
                directory,
                first_batch["part"][0].as_py(),
                chain([first_batch], batches),
                dtype,
            )

    shards_df = map_batches(
        stream.rows,
        write_partition,
        "shard long, documents long, tokens long, dtype string",
    )
    base_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shards_df.withColumn("base", base_offset).write.parquet(f"{directory}/manifest")


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``shard`` and ``ids``.

    ``ids`` contains packed little-endian uint32 values; use ``with_id_arrays`` to unpack them.
    """
    directory = HadoopFileSystem(spark, directory).address(directory)
    manifest_df = spark.read.parquet(f"{escape_glob(directory)}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                directory, entry["shard"], entry["dtype"], entry["base"]
            )

    shards_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), col("shard").cast("int")
    )
    return map_batches(
        shards_df,
        read_partition,
        "doc_id long, start long, n_tokens long, shard long, ids binary",
    )


def _write_shard(
    directory: str, shard_id: int, batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> pa.RecordBatch:
    n_docs = n_tokens = 0
    with (
        published(_get_shard_path(directory, shard_id, "tokens")) as token_file,
        published(_get_shard_path(directory, shard_id, "offsets")) as offset_file,
        published(_get_shard_path(directory, shard_id, "docs")) as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            token_ids, offsets = flatten_values(batch["ids"], dtype)
            token_file.write(token_ids)
            offset_file.write((offsets[1:] + n_tokens).astype("<u8"))
            doc_id_file.write(
                batch["doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy().astype("<i8")
            )
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
    return pa.record_batch(
        {
            "shard": [shard_id],
            "documents": [n_docs],
            "tokens": [n_tokens],
            "dtype": [dtype.str],
        }
    )


def _read_shard(
    directory: str, shard_id: int, dtype: str, base_offset: int
) -> Iterator[pa.RecordBatch]:
    shard = TokenShard(directory, shard_id, dtype)
    offsets = shard.offsets.astype(np.int64)
    for rows in slice_by_size(np.diff(offsets), READ_BATCH_TOKENS):
        bounds = offsets[rows.start : rows.stop + 1]
        doc_ids = shard.doc_ids[rows]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_ID_SENTINEL),
                "start": bounds[:-1] + base_offset,
                "n_tokens": np.diff(bounds),
                "shard": np.full(len(doc_ids), shard_id),
                "ids": to_binary_array(
                    shard.tokens[bounds[0] : bounds[-1]].astype("<u4"),
                    bounds - bounds[0],
                ),
            }
        )


def _get_shard_path(directory: str, shard_id: int, extension: str) -> str:
    return f"{directory}/shard-{shard_id:06d}.{extension}"


def _memory_map_array(path: str, dtype: str) -> np.ndarray:
    with open_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)
