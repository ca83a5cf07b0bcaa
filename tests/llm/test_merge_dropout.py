from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents, odd_rows, generate_text, edge_case_texts
from tests.support import to_multiset, create_df
from tierline.llm.merge_dropout import (
    SPACE_MARKER,
    PieceModel,
    encode_texts,
    is_skipped,
    with_decoded_text,
    with_pieces,
)
from tierline.llm.queries import PIECE_MODEL
from tierline.llm.tokenizer import get_vocabulary_path

texts = st.lists(
    edge_case_texts | st.text("ether ", max_size=90) | st.text("er", max_size=90),
    min_size=1,
    max_size=3,
)


@cache
def model() -> PieceModel:
    return PieceModel.read(get_vocabulary_path(PIECE_MODEL))


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model().content)


def encode_naive_bpe(text: str, key: int, dropout: float) -> list[int]:
    """Encode with naive BPE, repeatedly scanning the full text for the highest-scoring merge not skipped by dropout."""
    processor = library()
    symbols = list(enumerate(f" {text}".replace(" ", SPACE_MARKER))) if text else []
    while len(symbols) > 1:
        merged_ids = np.array(
            [processor.piece_to_id(a[1] + b[1]) for a, b in zip(symbols, symbols[1:])]
        )
        skip_mask = is_skipped(
            np.uint64(key),
            np.array([position for position, _ in symbols[:-1]]),
            merged_ids,
            dropout,
        )
        candidates = np.flatnonzero((merged_ids != processor.unk_id()) & ~skip_mask)
        if not len(candidates):
            break
        best = max(
            candidates,
            key=lambda index: (processor.get_score(int(merged_ids[index])), -index),
        )
        symbols[best : best + 2] = [
            (symbols[best][0], symbols[best][1] + symbols[best + 1][1])
        ]
    ids = []
    for _, symbol in symbols:
        in_vocab = processor.piece_to_id(symbol) != processor.unk_id()
        ids += processor.piece_to_id(
            [symbol] if in_vocab else [f"<0x{byte:02X}>" for byte in symbol.encode()]
        )
    return ids


@settings(max_examples=150, deadline=None, database=None)
@given(texts)
@example([" " * 200, "er" * 100, generate_text(1, 300)])
def test_encoding_without_dropout_matches_sentencepiece(batch):
    keys = np.zeros(len(batch), np.uint64)
    assert encode_texts(model(), pa.array(batch), keys, 0).to_pylist() == [
        library().encode(text) for text in batch
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(texts, st.sampled_from([0.1, 0.5, 1.0]))
@example([" " * 200, "there" * 40], 0.3)
def test_batched_encoding_matches_naive_bpe(batch, dropout):
    encoded = encode_texts(
        model(), pa.array(batch), np.arange(len(batch), dtype=np.uint64), dropout
    ).to_pylist()
    assert encoded == [
        encode_naive_bpe(text, key, dropout) for key, text in enumerate(batch)
    ]
    assert [library().decode(ids) for ids in encoded] == batch


def test_merge_skip_rate_matches_dropout_rate():
    positions = np.arange(100_000)
    assert (
        abs(is_skipped(np.uint64(7), positions, positions % 300, 0.1).mean() - 0.1)
        < 0.005
    )


def test_edge_case_rows_round_trip_losslessly(spark):
    docs_df = documents(
        spark,
        [*odd_rows(), (5000, f"{SPACE_MARKER}a {SPACE_MARKER} b")],
        "piece_ids",
        "decoded",
    )
    decoded_df = with_decoded_text(with_pieces(docs_df, model(), 0.2, seed=1), model())
    assert to_multiset(decoded_df, "doc_id", "decoded") == to_multiset(
        docs_df, "doc_id", "text"
    )


def test_encoding_varies_with_seed_and_key_but_not_partitioning(spark):
    docs_df = documents(spark, [(doc_id, generate_text(0, 200)) for doc_id in range(6)])

    def collect_piece_ids(df, seed):
        return {
            row.doc_id: tuple(row.piece_ids)
            for row in with_pieces(df, model(), 0.1, seed).collect()
        }

    baseline = collect_piece_ids(docs_df, 1)
    assert collect_piece_ids(docs_df.repartition(4), 1) == baseline
    assert len({*baseline.values(), *collect_piece_ids(docs_df, 2).values()}) == 12
    assert min(map(len, baseline.values())) > len(
        library().encode(generate_text(0, 200))
    )


def test_decoding_handles_special_and_invalid_ids(spark):
    ids_df = create_df(
        spark,
        "piece_ids array<int>",
        [([1, *library().encode("a"), 2],), ([None, -4, 10**6, 258],), ([],)],
    )
    assert [row.decoded for row in with_decoded_text(ids_df, model()).collect()] == [
        "a",
        "�" * 4,
        "",
    ]


def test_handles_empty_input(spark):
    assert with_decoded_text(
        with_pieces(documents(spark, []), model(), 0.1, 0), model()
    ).isEmpty()
