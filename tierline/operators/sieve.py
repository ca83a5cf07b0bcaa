"""Bitmap pre-filtering to avoid shuffling rows that a change cannot affect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tierline.functions.columns import quote

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
MAX_WORDS = 1 << 21

# Words are packed into blocks because a row costs the driver several times as much as a word.
# Only non-empty blocks are broadcast.
BLOCK_WORDS = 32


@dataclass(frozen=True)
class BitmapKeyFilter:
    """Splits a table without a shuffle, using a broadcast bitmap of the hashed ``keys`` of ``wanted``.

    The false positive rate is about 1 in 14 for ten million keys. Null is treated as a regular key value.
    """

    wanted: DataFrame
    keys: Sequence[str]

    def maybe(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in ``wanted``, plus some false positives."""
        return self._join(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match, the exact complement of ``maybe``."""
        return self._join(rows, "left_anti")

    def bitmap(self, rows: DataFrame) -> DataFrame:
        """Build the bitmap used to filter ``rows``. Its size is bounded, so it can be cached and reused."""
        block, word_offset, bit = self._position(rows)
        masks_df = self.wanted.selectExpr(
            f"{block} AS _block",
            f"{word_offset} AS _slot",
            f"shiftleft(1L, {bit}) AS _mark",
        )
        words_sql = ", ".join(
            f"bit_or(IF(_slot = {i}, _mark, 0L))" for i in range(BLOCK_WORDS)
        )
        return masks_df.groupBy("_block").agg(expr(f"array({words_sql}) AS _words"))

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        block, word_offset, bit = self._position(rows)
        is_bit_set = expr(
            f"{block} = _block AND getbit(_words[{word_offset}], {bit}) = 1"
        )
        return rows.join(broadcast(self.bitmap(rows)), is_bit_set, how)

    def _position(self, rows: DataFrame) -> tuple[str, str, str]:
        """Return SQL expressions for a key's block, word offset and bit, using the key types of ``rows``."""
        dtypes = dict(rows.dtypes)
        key_hash = f"xxhash64({', '.join(f'try_cast({quote(name)} AS {dtypes[name]})' for name in self.keys)})"
        word = f"pmod(shiftright({key_hash}, 6), {MAX_WORDS})"
        bit = f"int(pmod({key_hash}, 64))"
        return f"{word} DIV {BLOCK_WORDS}", f"int({word} % {BLOCK_WORDS})", bit
