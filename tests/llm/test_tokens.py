"""Tests for token counts and token files against the reference tokenizer run on unsplit texts."""

from __future__ import annotations

import json
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    sort_by_id,
    encode_with_reference,
    odd_rows,
    edge_case_texts,
    vocabulary,
)
from tests.support import to_multiset
from tierline.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tierline.llm.token_counts import with_token_counts
from tierline.llm.token_files import TokenShard, read_token_files, write_token_files
from tierline.llm.token_stream import with_id_arrays
from tierline.llm.tokenizer import Encoder, Vocabulary


@cache
def tiny_batches(name: str) -> Encoder:
    return Encoder(vocabulary(name).definition, batch_bytes=17)


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(st.none() | edge_case_texts, max_size=5))
def test_chunking_preserves_token_ids(name, texts):
    expected = [encode_with_reference(vocabulary(name), text) for text in texts]
    batch = pa.array(texts, pa.string())
    ids, offsets = tiny_batches(name).encode(batch)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert tiny_batches(name).count(batch).tolist() == [len(ids) for ids in expected]


def test_chunking_is_skipped_when_unsafe_for_tokenizer():
    definition = json.loads(vocabulary(BYTE_VOCABULARY).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    prefix_space_vocab = Vocabulary(json.dumps(definition))
    text = "one,two\nthree."
    assert Encoder(prefix_space_vocab.definition).encode(pa.array([text]))[
        0
    ].tolist() == encode_with_reference(prefix_space_vocab, text)


def test_token_counts_match_reference_for_edge_cases(spark):
    vocab = vocabulary(BYTE_VOCABULARY)
    rows = odd_rows()
    limit = len(encode_with_reference(vocab, rows[5][1]))
    counts_df = with_token_counts(
        documents(spark, rows, "n_tokens", "n_bytes", "note"), vocab, limit
    )
    lengths = [
        (doc_id, len((text or "").encode()), len(encode_with_reference(vocab, text)))
        for doc_id, text in rows
    ]
    expected = Counter((*row, row[2] > limit, "other") for row in lengths)
    assert (
        to_multiset(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit", "note")
        == expected
    )


def test_token_counts_handle_invalid_utf8(spark):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        with_token_counts(invalid_utf8_df, vocabulary(BYTE_VOCABULARY), 9)
        .first()
        .n_tokens
        == 3
    )


@pytest.mark.parametrize(("end_id", "dtype"), [(0, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_in_id_order(spark, tmp_path, end_id, dtype):
    vocab = vocabulary(BYTE_VOCABULARY)
    rows = odd_rows()
    output_dir = tmp_path / "with space"
    write_token_files(
        documents(spark, rows, "ids", "part").repartition(3),
        str(output_dir),
        vocab,
        end_id,
        20_000,
    )
    expected = [
        [*encode_with_reference(vocab, text), end_id] for _, text in sort_by_id(rows)
    ]

    actual = (
        with_id_arrays(read_token_files(spark, str(output_dir)))
        .toArrow()
        .sort_by("start")
        .to_pydict()
    )
    assert actual["doc_id"] == [doc_id for doc_id, _ in sort_by_id(rows)]
    assert actual["ids"] == expected
    assert actual["start"] == [0, *accumulate(map(len, expected[:-1]))]
    assert len(set(actual["shard"])) > 1

    flat_ids = np.concatenate(
        [np.memmap(path, dtype, "r") for path in sorted(output_dir.glob("*.tokens"))]
    )
    assert flat_ids.tolist() == [token_id for ids in expected for token_id in ids]
    assert (
        TokenShard(str(output_dir), actual["shard"][-1], dtype)[-1].tolist()
        == expected[-1]
    )


def test_token_files_reject_overwrite_and_detect_corruption(spark, tmp_path):
    df = documents(spark, [(1, "some words")])
    vocab = vocabulary(BYTE_VOCABULARY)
    write_token_files(df, str(tmp_path), vocab, 0)
    with pytest.raises(FileExistsError):
        write_token_files(df, str(tmp_path), vocab, 0)
    (tmp_path / "shard-000000.tokens").write_bytes(b"\0\0")
    with pytest.raises(ValueError, match="do not fit"):
        TokenShard(str(tmp_path), 0, "<u2")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    empty_df = documents(spark, [])
    vocab = vocabulary(BYTE_VOCABULARY)
    write_token_files(empty_df, str(tmp_path), vocab, 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert with_token_counts(empty_df, vocab, 1).isEmpty()
