"""Vectorized character matching, word splitting and hashing for batches of texts."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from tierline.functions.columns import column
from tierline.llm.tasks import SLICE_BYTES, sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIXER, _SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def sanitize_utf8(column_name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(column(column_name).cast("string"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, for the character class ``pattern``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    is_member = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{pattern}+", all_chars):
        is_member[match.start() : match.end()] = True
    return is_member


@cache
def _build_lowercase_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1)
    uppercase_codes = np.flatnonzero(character_class(r"[\p{Lu}\p{Lt}]"))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


@lru_cache(maxsize=1)
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN), -1, 1 << 64))
    return np.cumprod(np.full(count, GOLDEN)), np.cumprod(np.full(count, inverse))


@dataclass(frozen=True)
class CodePointBatch:
    """Lowercased code points for a batch of texts, with a newline before and after each text.

    Text ``i`` starts at ``offsets[i]`` and keeps its original length. Nulls are treated as empty. If the
    batch is a chunk of one long text, ``skipped`` is the chunk's character offset in that text.
    """

    codes: np.ndarray
    offsets: np.ndarray
    skipped: int = 0

    @classmethod
    def of(cls, strings: list[str], skipped: int = 0) -> CodePointBatch:
        codes = _build_lowercase_table().take(
            to_code_points("\n".join(["", *strings, ""]))
        )
        return cls(
            codes,
            sizes_to_offsets([len(string) + 1 for string in strings]) + 1,
            skipped,
        )

    @classmethod
    def in_parts(cls, texts: pa.Array, boundary: str) -> Iterator[CodePointBatch]:
        """Yield batches for one slice. A long text has its own slice and is split after ``boundary`` matches."""
        strings, start = texts.fill_null("").to_pylist(), 0
        while len(strings) == 1 and (
            match := regex.search(boundary, strings[0], pos=start + SLICE_BYTES)
        ):
            yield cls.of([strings[0][start : match.end()]], start)
            start = match.end()
        yield cls.of([string[start:] for string in strings], start)

    def matching(self, pattern: str) -> np.ndarray:
        return character_class(pattern).take(self.codes)

    def runs(self, pattern: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of a character class, which must not match newlines."""
        is_match = self.matching(pattern)
        edges = np.flatnonzero(is_match[1:] != is_match[:-1]) + 1
        return edges[::2], edges[1::2]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the characters in each span."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = _compute_hash_powers(
            max(len(self.codes), 2 * SLICE_BYTES)
        )
        return (
            np.cumsum(self.codes.view(np.uint64) * powers[: len(self.codes)]),
            inverse_powers,
        )
