"""Order-preserving packing of documents into training sequences.

The token stream is split into windows by dynamic programming. A window's cost is its padding plus
a penalty for its split point, so the minimum cost of reaching position ``p`` is

    cost(p) = penalty(p) + window - p + min(cost(q) + q  for splits q with p - window <= q < p)

A monotonic queue computes this sliding-window minimum in amortised constant time per candidate split.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)

from tierline.llm.tasks import (
    slice_by_size,
    to_binary_array,
    flatten_values,
    map_batches,
    get_positions_in_groups,
)
from tierline.llm.token_stream import RANGE_BYTES, build_token_stream
from tierline.llm.tokenizer import Vocabulary

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# A task packs about this many tokens at a time, regardless of the size of its range.
STRETCH_TOKENS = 1 << 21
OUTPUT_BATCH_TOKENS = 1 << 18


@dataclass(frozen=True)
class SplitCosts:
    """Penalties for ending a window, measured in padding tokens. Document boundaries have no penalty.

    ``truncation`` applies at a sentence boundary inside a document. A sentence longer than ``long_sentence``
    or the window may also be split every ``stride`` tokens, with a penalty of ``broken_sentence``.
    """

    truncation: int = 32
    broken_sentence: int = 128
    long_sentence: int = 256
    stride: int = 16


def pack_in_order(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 2048,
    costs: SplitCosts = SplitCosts(),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows, each terminated by ``end_id``, into sequences of at most ``window`` tokens.

    Returns one row per document piece: its ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers.
    Sequence ids increase with ``doc_id`` but are not consecutive. Ranges of about ``range_bytes`` of
    text are packed optimally and independently, adding at most one extra sequence per range.

    Every row is packed, including duplicates; null ids sort first. Null or empty text yields only
    ``end_id``, and long documents span as many sequences as needed. Ties between equal-cost packings
    are broken in favour of later splits. Empty input yields no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    stream = build_token_stream(documents, vocabulary, end_id, range_bytes)
    dtype = stream.dtype
    vocab_ends_sentence = vocabulary.encoder().ends_sentence
    ends_sentence = np.pad(
        vocab_ends_sentence, (0, max(end_id + 1 - len(vocab_ends_sentence), 0))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for batch in _rebatch_by_offset(batches, dtype):
            ids, offsets = flatten_values(batch["ids"], dtype)
            sentence_bounds = np.flatnonzero(ends_sentence[ids]) + 1
            splits = find_optimal_splits(
                *find_candidate_splits(offsets, sentence_bounds, window, costs), window
            )
            yield from _build_piece_batches(
                batch["doc_id"],
                ids,
                offsets,
                splits,
                (batch["part"][0].as_py() << 32) + num_sequences,
            )
            num_sequences += len(splits) - 1

    return map_batches(stream.rows, pack_partition, PIECES_SCHEMA)


def build_padded_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``window`` and piece ``lengths`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def find_candidate_splits(
    document_bounds: np.ndarray,
    sentence_bounds: np.ndarray,
    window: int,
    costs: SplitCosts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate split positions, starting at 0 and at most ``window`` apart, and their penalties."""
    # Keep the end-of-document token with the document's last sentence.
    boundaries = np.union1d(
        document_bounds, sentence_bounds[~np.isin(sentence_bounds + 1, document_bounds)]
    )
    lengths = np.diff(boundaries)
    stride = min(costs.stride, window)
    inner_split_counts = np.where(
        lengths > min(costs.long_sentence, window), (lengths - 1) // stride, 0
    )
    steps = get_positions_in_groups(inner_split_counts + 1)
    positions = np.append(
        np.repeat(boundaries[:-1], inner_split_counts + 1) + steps * stride,
        boundaries[-1],
    )
    penalties = np.append(
        np.where(steps > 0, costs.broken_sentence, costs.truncation), 0
    )
    penalties[np.searchsorted(positions, document_bounds)] = 0
    return positions, penalties


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, window: int
) -> np.ndarray:
    """Return the splits that minimise padding plus penalties, including the first and last of ``positions``."""
    # Monotonic queue of (cost + position, position, index); all three increase from front to back.
    queue = deque([(0, 0, 0)])
    backpointers = [0]
    for index, (position, penalty) in enumerate(
        zip(positions[1:].tolist(), penalties[1:].tolist()), 1
    ):
        while queue[0][1] < position - window:
            queue.popleft()
        min_value, _, best_index = queue[0]
        backpointers.append(best_index)
        value = min_value + window + penalty
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(backpointers[split_indices[-1]])
    return positions[split_indices[::-1]]


def _rebatch_by_offset(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents by starting token offset, so that packing is independent of the Arrow batch size."""

    def assign_chunk_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        token_offset = 0
        for batch in batches:
            offsets = flatten_values(batch["ids"], dtype)[1] + token_offset
            runs = np.unique(
                offsets[:-1] // STRETCH_TOKENS, return_index=True, return_counts=True
            )
            yield from (
                (chunk_id, batch.slice(start, count))
                for chunk_id, start, count in zip(*runs)
            )
            token_offset = offsets[-1]

    for _, parts in groupby(assign_chunk_ids(), itemgetter(0)):
        yield pa.concat_batches([part for _, part in parts])


def _build_piece_batches(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> Iterator[pa.RecordBatch]:
    piece_bounds = np.union1d(offsets, splits)
    for chunk in slice_by_size(np.diff(piece_bounds), OUTPUT_BATCH_TOKENS):
        bounds = piece_bounds[chunk.start : chunk.stop + 1]
        starts = bounds[:-1]
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        sequence_indices = np.searchsorted(splits, starts, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts - offsets[doc_indices],
                "length": np.diff(bounds),
                "doc_tokens": offsets[doc_indices + 1] - offsets[doc_indices],
                "sequence_id": sequence_indices + first_sequence_id,
                "offset": starts - splits[sequence_indices],
                "ids": to_binary_array(
                    ids[bounds[0] : bounds[-1]].astype("<u4"), bounds - bounds[0]
                ),
            }
        )
