"""SentencePiece BPE encoder with deterministic BPE-dropout, and the matching decoder.

BPE keeps a priority queue of adjacent symbol pairs that form a piece, and always merges the
best-ranked pair, breaking ties by leftmost position. With dropout (Provilkov et al., "BPE-Dropout",
2020) a candidate merge may be skipped. Here that decision is a hash of the seed, document key,
position and piece id, so results are identical across tasks and retries, and merging can be
vectorised across words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tierline.functions.columns import column
from tierline.llm.tasks import (
    SLICE_BYTES,
    slice_by_size,
    to_binary_array,
    flatten_values,
    to_list_array,
    sizes_to_offsets,
    slice_texts,
    with_arrow_udf_columns,
)
from tierline.llm.text import GOLDEN, to_code_points, mix64, sanitize_utf8

SPACE_MARKER = "\u2581"

# Words are bucketed by length and merged in batches; words too long for any bucket get their own heap.
_BUCKET_WIDTHS = (1, 4, 8, 16, 32, 64)
_SLOT_BITS = 6
_NO_CANDIDATE = np.iinfo(np.int32).max
_MERGED = -1

# Leading and repeated spaces, a ligature and a tab, which a normalising model would alter.
_NORMALIZATION_PROBE = " a  \ufb01\t"


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece BPE model with byte fallback and no input normalisation."""

    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: Path | str) -> PieceModel:
        """Load a model file, raising ``ValueError`` if it cannot round-trip arbitrary text."""
        content = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=content)
        if not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError(f"{path} has no byte fallback")
        if processor.normalize(
            _NORMALIZATION_PROBE
        ) != f" {_NORMALIZATION_PROBE}".replace(" ", SPACE_MARKER):
            raise ValueError(
                f"{path} must only mark spaces and put one before the text"
            )
        return cls(content)


def with_pieces(
    documents: DataFrame,
    model: PieceModel,
    dropout: float,
    seed: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the text into ``piece_ids``, skipping each candidate merge with probability ``dropout``.

    Use a new ``seed`` per epoch. Without dropout the ids match the SentencePiece library, except
    that a literal U+2581 is encoded as byte pieces, since it would otherwise decode to a space.

    Null text yields null and empty text yields an empty array. Rows with the same key and text get
    the same pieces; null is a valid key. An existing ``piece_ids`` column is replaced, and other
    columns pass through.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")

    def encode(texts: pa.Array, keys: pa.Array) -> Iterator[tuple]:
        for chunk in slice_texts(texts):
            yield (
                encode_texts(
                    model, texts[chunk], keys[chunk].to_numpy().view(np.uint64), dropout
                ),
            )

    seeded_key = xxhash64(lit(seed).cast("long"), column(key_col))
    return with_arrow_udf_columns(
        documents, encode, "piece_ids array<int>", sanitize_utf8(text_col), seeded_key
    )


def with_decoded_text(
    df: DataFrame, model: PieceModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a ``decoded`` text column, replacing any existing column of that name.

    Null input yields null. Control pieces are dropped; null or unknown ids and invalid UTF-8 decode to U+FFFD.
    """

    def decode(id_lists: pa.Array) -> Iterator[tuple]:
        tables = _tables(model.content)
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        for chunk in slice_by_size(lengths + 1, SLICE_BYTES):
            piece_ids = id_lists[chunk].flatten().fill_null(tables.unknown).to_numpy()
            piece_ids = np.where(
                (piece_ids >= 0) & (piece_ids < tables.size), piece_ids, tables.unknown
            )
            data, piece_offsets = flatten_values(tables.spellings.take(piece_ids))
            raw_texts = to_binary_array(
                data, piece_offsets[sizes_to_offsets(lengths[chunk])]
            ).to_pylist()
            texts = [
                text.removeprefix(b" ").decode(errors="replace") for text in raw_texts
            ]
            yield (
                pa.array(
                    texts,
                    pa.string(),
                    mask=id_lists[chunk].is_null().to_numpy(zero_copy_only=False),
                ),
            )

    return with_arrow_udf_columns(df, decode, "decoded string", column(ids_col))


def is_skipped(
    keys: np.ndarray, positions: np.ndarray, piece_ids: np.ndarray, dropout: float
) -> np.ndarray:
    """Return a mask of the merges to skip, based on a hash of document key, character position and piece id."""
    merge_hashes = (
        positions.astype(np.uint64) << 32 | piece_ids.astype(np.uint64)
    ) * GOLDEN
    return mix64(keys + merge_hashes) >> 32 < round(dropout * (1 << 32))


def encode_texts(
    model: PieceModel, texts: pa.Array, keys: np.ndarray, dropout: float
) -> pa.Array:
    """Encode each text as piece ids, seeding dropout with its unsigned 64-bit key."""
    tables = _tables(model.content)
    # Add the leading space that the model expects, and a sentinel that prevents merges across texts.
    padded = [f" {text}\0" if text else "\0" for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = to_code_points("".join(padded))
    offsets = sizes_to_offsets(lengths)
    symbols = tables.characters.take(code_points)
    symbols[offsets[1:] - 1] = tables.unknown
    _MergeQueues(tables, symbols, offsets, keys, dropout).work_off()
    symbols[offsets[1:] - 1] = _MERGED
    piece_starts = np.flatnonzero(symbols != _MERGED)
    ids, id_offsets = _with_byte_fallback(
        tables, symbols[piece_starts], code_points[piece_starts]
    )
    return to_list_array(
        ids.astype(np.int32),
        id_offsets[np.searchsorted(piece_starts, offsets)],
        texts.is_null(),
    )


def _with_byte_fallback(
    tables: _LookupTables, symbols: np.ndarray, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode unknown characters as UTF-8 byte pieces. Return the ids and each symbol's offset into them."""
    is_unknown = symbols == tables.unknown
    unknown = code_points[is_unknown]
    widths = np.ones(len(symbols), np.int64)
    widths[is_unknown] += np.searchsorted([0x80, 0x800, 0x10000], unknown, "right")
    ids = np.repeat(symbols, widths)
    ids[ids == tables.unknown] = tables.bytes[
        np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)
    ]
    return ids, sizes_to_offsets(widths)


class _LookupTables:
    """Encoding and decoding lookup tables built from a model's vocabulary."""

    def __init__(self, content: bytes) -> None:
        model = SentencePieceProcessor(model_proto=content)
        self.size = model.get_piece_size()
        self.unknown = model.unk_id()
        self.bytes = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        }
        scores = np.array([model.get_score(piece_id) for piece_id in range(self.size)])
        self.ranks = np.unique(-scores, return_inverse=True)[1]

        piece_bytes = {piece_id: piece.encode() for piece, piece_id in ids.items()} | {
            self.unknown: "\ufffd".encode()
        }
        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.bytes.tolist())
        }
        self.spellings = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in range(self.size)],
            pa.large_binary(),
        )

        self.characters = np.full(0x110000, self.unknown)
        bigrams, merges = set(), {}
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = piece_id
            bigrams.update(
                ids[a] * self.size + ids[b]
                for a, b in pairwise(piece)
                if a in ids and b in ids
            )
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]] * self.size + ids[piece[split:]]] = (
                        piece_id
                    )
        self.merges = merges
        self._pairs = pd.Index([*merges, *(bigrams - merges.keys())])
        self._results = np.array(
            [*merges.values()] + [-1] * (len(self._pairs) - len(merges) + 1)
        )

    def join(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol pair's merged piece id (-1 if none) and whether the two are adjacent in any piece."""
        pair_indices = self._pairs.get_indexer(left * self.size + right)
        return self._results.take(pair_indices), pair_indices >= 0


@lru_cache(maxsize=1)
def _tables(content: bytes) -> _LookupTables:
    return _LookupTables(content)


class _MergeQueues:
    """Per-word priority queues that apply BPE merges to ``symbols`` in place.

    A piece's id is stored at its first character, and its other positions are set to ``_MERGED``.

    Word boundaries fall between characters that are not adjacent in any piece. Merges never cross
    them, so one queue per word gives the same result as a single queue for the whole text.
    """

    def __init__(
        self,
        tables: _LookupTables,
        symbols: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        self._tables = tables
        self._symbols = symbols
        self._dropout = dropout
        positions = np.arange(len(symbols))
        lengths = np.diff(offsets)
        self._keys = np.repeat(keys, lengths)
        self._places = positions - np.repeat(offsets[:-1], lengths)
        self._before = positions - 1
        self._after = positions + 1
        # The candidate at each position is the piece formed by merging that symbol with the next.
        self._candidates, self._is_joined = tables.join(symbols, np.roll(symbols, -1))

    def work_off(self) -> None:
        bounds = np.append(0, np.flatnonzero(~self._is_joined) + 1)
        starts, lengths = bounds[:-1], np.diff(bounds)
        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            words = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._side_by_side(starts[words], lengths[words], width)
        for word in np.flatnonzero(lengths > _BUCKET_WIDTHS[-1]):
            self._alone(int(bounds[word]), int(bounds[word + 1]))

    def _side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge a bucket of words at once. Each step pops the best entry from each word's column of ``queues``."""
        slots = np.arange(width)[:, None]
        pieces = self._candidates.take(starts + np.minimum(slots, lengths - 1))
        queues = np.where(
            pieces < 0, _NO_CANDIDATE, self._tables.ranks[pieces] << _SLOT_BITS | slots
        ).astype(np.int32)
        while len(
            words := np.flatnonzero((best := queues.min(axis=0)) != _NO_CANDIDATE)
        ):
            slot = best[words] & (1 << _SLOT_BITS) - 1
            queues[slot, words] = _NO_CANDIDATE
            left = starts[words] + slot
            accepted = np.flatnonzero(~self._skips(left))
            words, left = words[accepted], left[accepted]
            for stale_pos in (self._merge(left), self._before[left]):
                queues[np.maximum(stale_pos - starts[words], 0), words] = _NO_CANDIDATE
            for pos in (self._before[left], left):
                merged_ids, _ = self._tables.join(
                    self._symbols[pos],
                    self._symbols.take(self._after[pos], mode="wrap"),
                )
                mergeable = np.flatnonzero(merged_ids >= 0)
                updated_words = words[mergeable]
                pos = pos[mergeable]
                merged_ids = merged_ids[mergeable]
                self._candidates[pos] = merged_ids
                slot = pos - starts[updated_words]
                queues[slot, updated_words] = (
                    self._tables.ranks[merged_ids] << _SLOT_BITS | slot
                )

    def _alone(self, start: int, end: int) -> None:
        tables = self._tables
        symbols = self._symbols
        candidates = self._candidates
        indices = start + np.flatnonzero(candidates[start:end] >= 0)
        heap = sorted(
            zip(
                tables.ranks[candidates[indices]].tolist(),
                indices.tolist(),
                candidates[indices].tolist(),
            )
        )
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            if (
                symbols[left] == _MERGED
                or candidates[left] != piece_id
                or self._skips(slice(left, left + 1))[0]
            ):
                continue
            self._merge(left)
            for pos in {max(int(self._before[left]), start), left}:
                merged_id = tables.merges.get(
                    symbols[pos] * tables.size + symbols[self._after[pos]], -1
                )
                candidates[pos] = merged_id
                if merged_id >= 0:
                    heapq.heappush(heap, (int(tables.ranks[merged_id]), pos, merged_id))

    def _skips(self, left: np.ndarray | slice) -> np.ndarray:
        return is_skipped(
            self._keys[left], self._places[left], self._candidates[left], self._dropout
        )

    def _merge(self, left: np.ndarray | int) -> np.ndarray:
        """Merge the symbols at ``left`` with their successors and return the successors' positions."""
        right = self._after[left]
        after_right = self._after[right]
        self._symbols[left], self._symbols[right] = self._candidates[left], _MERGED
        self._after[left], self._before[after_right] = after_right, left
        return right
