"""Tokenize a corpus into one stream ordered by ``doc_id``, with range partitions balanced by byte size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, octet_length

from tierline.llm.sampling import hash_to_uniform
from tierline.llm.tasks import (
    ROW_BYTES,
    to_binary_array,
    flatten_values,
    to_list_array,
    with_arrow_udf_columns,
)
from tierline.llm.text import sanitize_utf8
from tierline.llm.tokenizer import Vocabulary
from tierline.runtime import cached

RANGE_BYTES = 16 << 20

# Capping the range count bounds the sample of ids collected to the driver. Past the cap, ranges get larger.
MAX_RANGES = 1 << 17
SAMPLES_PER_RANGE = 32

# Represents a null ``doc_id`` in non-nullable storage. Like null, it sorts first.
NULL_ID_SENTINEL = np.iinfo(np.int64).min


@dataclass(frozen=True)
class TokenStream:
    """Sorted ``(doc_id, part, ids)`` rows, where ``part`` is both the range index and the partition id.

    ``ids`` contains a document's token ids followed by the end-of-document id, packed as ``dtype``.
    """

    rows: DataFrame
    dtype: np.dtype


def build_token_stream(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    range_bytes: int = RANGE_BYTES,
) -> TokenStream:
    """Tokenize ``(doc_id, text)`` rows map-side, then shuffle the packed token ids once.

    Range bounds depend only on the data, not on its partitioning, so the stream is deterministic across
    runs and retries. Null ids sort first; rows with the same id are ordered by their tokens.
    """
    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    bounds = _compute_range_bounds(texts_df, range_bytes)
    dtype = np.promote_types(
        vocabulary.encoder().dtype, np.min_scalar_type(np.uint32(end_id))
    )

    def encode_batch(doc_ids: pa.Array, texts: pa.Array) -> Iterator[tuple]:
        token_ids, offsets = vocabulary.encoder().encode(texts)
        terminated_ids = np.insert(
            token_ids.astype(dtype, copy=False), offsets[1:], end_id
        )
        partition_ids = np.searchsorted(
            bounds, doc_ids.fill_null(NULL_ID_SENTINEL).to_numpy(), "right"
        )
        yield partition_ids.astype(np.int32), to_binary_array(
            terminated_ids, offsets + np.arange(len(offsets))
        )

    encoded_df = with_arrow_udf_columns(
        texts_df, encode_batch, "part int, ids binary", "doc_id", "text"
    ).drop("text")
    return TokenStream(
        encoded_df.repartitionById(len(bounds) + 1, "part").sortWithinPartitions(
            "doc_id", "ids"
        ),
        dtype,
    )


def _compute_range_bounds(texts_df: DataFrame, range_bytes: int) -> np.ndarray:
    """Compute the ``doc_id`` partition boundaries from a sample weighted by document size."""
    weight = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    with cached(texts_df.select("doc_id", weight.alias("weight")).dropna()) as sizes_df:
        total_bytes = sizes_df.agg(F.sum("weight")).first()[0] or 0
        n_ranges = min(math.ceil(total_bytes / range_bytes), MAX_RANGES)
        if n_ranges < 2:
            return np.empty(0, np.int64)
        n_draws = floor(
            col("weight") * (n_ranges * SAMPLES_PER_RANGE / total_bytes)
            + hash_to_uniform("doc_id")
        )
        sample = (
            sizes_df.select("doc_id", n_draws.alias("hits"))
            .filter("hits > 0")
            .toArrow()
        )
    doc_ids = np.sort(np.repeat(sample["doc_id"].to_numpy(), sample["hits"].to_numpy()))
    return (
        np.unique(doc_ids[np.arange(1, n_ranges) * len(doc_ids) // n_ranges])
        if len(doc_ids)
        else doc_ids
    )


def with_id_arrays(df: DataFrame) -> DataFrame:
    """Unpack the binary ``ids`` column of little-endian 32-bit integers into an array column."""

    def unpack(packed: pa.Array) -> Iterator[tuple]:
        yield (to_list_array(*flatten_values(packed, "<i4"), packed.is_null()),)

    return with_arrow_udf_columns(df, unpack, "ids array<int>", "ids")
