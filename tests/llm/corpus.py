"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df
from tierline.llm.tokenizer import Vocabulary, get_vocabulary_path

# Fragments that tokenizers handle differently: whitespace variants, contractions, special tokens, combining marks.
EDGE_CASE_FRAGMENTS = [
    *[" ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "\0"],
    *[
        "a",
        "the",
        "The",
        "'s",
        "'",
        ".",
        "!",
        "=",
        "1",
        "23",
        "é",
        "ß",
        "Σ",
        "́",
        "̸",
        "日本",
        "😀",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<s>"],
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ke mi no su ra the ing er on"
) -> str:
    """Generate sentences of synthetic words from randomly chosen syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in words)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with regular, null, empty, blank and very long texts, plus a duplicate row and a null id."""
    regular_rows = [(i * 7 - 30, generate_text(i, 5 + i * 9)) for i in range(40)]
    edge_case_rows = [
        (1000, None),
        (1001, ""),
        (1002, " \n "),
        (1003, "".join(EDGE_CASE_FRAGMENTS)),
        (1004, "ab" * 3000),
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        (1 << 60, generate_text(99, 60_000)),
        regular_rows[3],
        (None, "without an id"),
    ]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame, with constant ``extra_columns`` for testing name collisions."""
    return create_df(spark, "doc_id long, text string", rows).withColumns(
        {name: lit("other") for name in extra_columns}
    )


@cache
def vocabulary(name: str) -> Vocabulary:
    return Vocabulary.read(get_vocabulary_path(name))


@cache
def _load_reference_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def encode_with_reference(vocab: Vocabulary, text: str | None) -> list[int]:
    return (
        _load_reference_tokenizer(vocab.definition)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def unpack_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def sort_by_id(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is not None, row[0]))
