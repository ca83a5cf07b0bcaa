from __future__ import annotations

from itertools import combinations, groupby, pairwise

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
    generate_text,
    unpack_ids,
    vocabulary,
)
from tests.support import to_multiset
from tierline.llm import packing
from tierline.llm.packing import (
    SplitCosts,
    find_candidate_splits,
    find_optimal_splits,
    pack_in_order,
    build_padded_sequences,
)
from tierline.llm.queries import WORD_VOCABULARY


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 12])),
        min_size=1,
        max_size=9,
    )
)
def test_optimal_split_cost_matches_brute_force(steps):
    positions = np.cumsum([0, *(step for step, _ in steps)])
    penalties = np.array([0, *(penalty for _, penalty in steps)])
    penalty_by_position = dict(zip(positions, penalties))

    def compute_cost(splits):
        return sum(
            10 - (b - a) + penalty_by_position[b] if b - a <= 10 else np.inf
            for a, b in pairwise(splits)
        )

    inner_positions = positions[1:-1]
    candidates = [
        (0, *splits, positions[-1])
        for size in range(len(inner_positions) + 1)
        for splits in combinations(inner_positions, size)
    ]
    actual = tuple(find_optimal_splits(positions, penalties, 10))
    assert actual in candidates
    assert compute_cost(actual) == min(map(compute_cost, candidates))


def test_only_long_sentences_can_be_split():
    costs = SplitCosts(truncation=2, broken_sentence=9, long_sentence=6, stride=4)
    positions, penalties = find_candidate_splits(
        np.array([0, 5, 18]), np.array([3, 4, 15]), 8, costs
    )
    assert dict(zip(positions, penalties)) == {
        0: 0,
        3: 2,
        5: 0,
        9: 9,
        13: 9,
        15: 2,
        18: 0,
    }


@pytest.mark.parametrize("window", [7, 2048])
def test_every_token_is_packed_once_and_in_order(spark, window):
    vocab = vocabulary(WORD_VOCABULARY)
    rows = odd_rows()
    packed_df = pack_in_order(
        documents(spark, rows, "ids", "start", "part"),
        vocab,
        1,
        window,
        range_bytes=30_000,
    )
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    ids_by_doc = {
        doc_id: [*encode_with_reference(vocab, text), 1] for doc_id, text in rows
    }

    expected_ids = [
        token_id for doc_id, _ in sort_by_id(rows) for token_id in ids_by_doc[doc_id]
    ]
    assert unpack_ids(b"".join(segment.ids for segment in segments)) == expected_ids
    for _, sequence in groupby(segments, lambda segment: segment.sequence_id):
        token_count = 0
        for segment in sequence:
            assert (segment.offset, segment.doc_tokens) == (
                token_count,
                len(ids_by_doc[segment.doc_id]),
            )
            assert (
                unpack_ids(segment.ids)
                == ids_by_doc[segment.doc_id][
                    segment.start : segment.start + segment.length
                ]
            )
            token_count += segment.length
        assert 0 < token_count <= window


def test_splits_at_sentence_boundaries_with_little_padding_regardless_of_partitioning(
    spark,
):
    vocab = vocabulary(WORD_VOCABULARY)
    docs_df = documents(spark, [(n, generate_text(n, 20 + n * 5)) for n in range(200)])
    packed_df = pack_in_order(docs_df, vocab, 1, range_bytes=400_000)
    segments = packed_df.collect()
    non_final_segments = [
        segment
        for segment in segments
        if segment.start + segment.length < segment.doc_tokens
    ]
    assert {unpack_ids(segment.ids)[-1] for segment in non_final_segments} == set(
        encode_with_reference(vocab, ".")
    )
    assert sum(segment.length for segment in segments) > 0.96 * 2048 * len(
        {segment.sequence_id for segment in segments}
    )
    assert to_multiset(
        pack_in_order(docs_df.repartition(5), vocab, 1, range_bytes=400_000)
    ) == to_multiset(packed_df)


def test_high_truncation_penalty_prevents_document_splits(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(30)]
    )
    packed_df = pack_in_order(
        docs_df, vocabulary(WORD_VOCABULARY), 1, 200, SplitCosts(truncation=10_000)
    )
    assert packed_df.count() == 30


def test_segments_are_concatenated_into_padded_sequences(spark):
    vocab = vocabulary(WORD_VOCABULARY)
    packed_df = pack_in_order(
        documents(spark, [(2, "b c"), (1, "a"), (3, "d e f")]), vocab, 1, window=6
    )
    a, b, c, d, e, f = encode_with_reference(vocab, "a b c d e f")
    sequences = [
        (unpack_ids(row.ids), row.lengths)
        for row in sorted(build_padded_sequences(packed_df, 6, 9).collect())
    ]
    assert sequences == [([a, 1, b, c, 1, 9], [2, 3]), ([d, e, f, 1, 9, 9], [4])]


def test_rebatching_is_independent_of_input_batch_size(monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_TOKENS", 10)
    table = pa.table({"ids": [bytes(2 * length) for length in (4, 4, 4, 25, 1, 1, 9)]})
    for batch_size in (1, 2, 7):
        assert [
            len(batch)
            for batch in packing._rebatch_by_offset(
                table.to_batches(batch_size), np.dtype("<u2")
            )
        ] == [3, 1, 3]


def test_handles_empty_input(spark):
    assert pack_in_order(documents(spark, []), vocabulary(WORD_VOCABULARY), 1).isEmpty()
