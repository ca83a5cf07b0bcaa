"""Exact per-document token counts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tierline.llm.tasks import with_arrow_udf_columns
from tierline.llm.text import sanitize_utf8
from tierline.llm.tokenizer import Vocabulary


def with_token_counts(
    documents: DataFrame, vocabulary: Vocabulary, limit: int, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for texts with more than ``limit`` tokens.

    An Arrow UDF tokenizes batches of equal byte size and returns only the counts. Long texts are split
    at boundaries that cannot affect tokenization. No special tokens are added and nothing is truncated.

    All rows are kept, including duplicates. A null text has zero bytes and zero tokens.
    Existing columns are preserved, except that those with an output column's name are overwritten.
    """

    def count_tokens(texts: pa.Array) -> Iterator[tuple]:
        yield (vocabulary.encoder().count(texts),)

    df = documents.withColumn(
        "n_bytes", coalesce(octet_length(sanitize_utf8(text_col)), lit(0)).cast("long")
    )
    counts_df = with_arrow_udf_columns(
        df, count_tokens, "n_tokens long", sanitize_utf8(text_col)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
