"""Word shingling, MinHash LSH banding and exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tierline.llm.tasks import sizes_to_offsets, get_positions_in_groups, slice_texts
from tierline.llm.text import GOLDEN, CodePointBatch, mix64

# Matrix multiplication is faster than pairwise intersection once pairs outnumber sets by this factor.
_DENSE_PAIRS_PER_SET = 4
_PRODUCT_COLUMNS = 2048


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit ``hashes`` of each text's word n-grams; set ``i`` starts at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build shingle sets from lower-cased, whitespace-separated words.

        A non-blank text with fewer than ``shingle_size`` words yields a single shingle.
        """
        hashes, sizes = zip(
            *[
                _hash_shingles(texts[chunk], shingle_size)
                for chunk in slice_texts(texts)
            ]
        )
        return cls(np.concatenate(hashes), sizes_to_offsets(np.concatenate(sizes)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hashes per non-empty set. Equal sets have equal fingerprints."""
        starts = self.offsets[:-1][self.sizes > 0]
        return np.column_stack(
            [
                np.add.reduceat(values, starts)
                for values in (self.hashes, mix64(self.hashes))
            ]
        )

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each pair of non-empty sets."""
        intersection_sizes = self._overlaps(left, right)
        return intersection_sizes / (
            self.sizes[left] + self.sizes[right] - intersection_sizes
        )

    def _overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets."""
        if len(left) <= _DENSE_PAIRS_PER_SET * len(self.offsets):
            return np.array(
                [
                    len(np.intersect1d(self[a], self[b], assume_unique=True))
                    for a, b in zip(left, right)
                ]
            )
        num_sets = len(self.sizes)
        set_ids, (shingle_ids, _) = np.repeat(
            np.arange(num_sets), self.sizes
        ), pd.factorize(self.hashes)
        (left_sets, left), (right_sets, right) = (
            np.unique(side, return_inverse=True) for side in (left, right)
        )
        is_shared = np.bincount(shingle_ids) > 1
        for side in (left_sets, right_sets):
            is_shared &= (
                np.bincount(
                    shingle_ids[np.isin(set_ids, side, kind="table")],
                    minlength=len(is_shared),
                )
                > 0
            )
        shared_mask = is_shared[shingle_ids]
        set_ids = set_ids[shared_mask]
        shingle_ids = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
        intersection_sizes = np.zeros((len(left_sets), len(right_sets)))
        for block_start in range(0, int(is_shared.sum()), _PRODUCT_COLUMNS):
            in_block = np.flatnonzero(
                (shingle_ids >= block_start)
                & (shingle_ids < block_start + _PRODUCT_COLUMNS)
            )
            incidence = np.zeros(
                (num_sets, shingle_ids[in_block].max() - block_start + 1), np.float32
            )
            incidence[set_ids[in_block], shingle_ids[in_block] - block_start] = 1
            intersection_sizes += incidence[left_sets] @ incidence[right_sets].T
        return intersection_sizes[left, right]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    hashes, offsets = [], 0
    for batch in CodePointBatch.in_parts(texts, r"\s"):
        starts, ends = batch.runs(r"\S")
        hashes.append(batch.hashes(starts, ends))
        offsets += np.searchsorted(starts, batch.offsets)
    return np.concatenate(hashes), offsets


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, word_offsets = _hash_words(texts)
    lengths = np.diff(word_offsets)
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    starts = np.repeat(word_offsets[:-1], counts) + get_positions_in_groups(counts)
    text_ends = np.repeat(word_offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(shingle_size):
        hashes = hashes * GOLDEN + word_hashes.take(starts + step, mode="clip") * (
            starts + step < text_ends
        )
    hashes = mix64(hashes)
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
        text_ends[1:] != text_ends[:-1]
    )
    return hashes[is_first_occurrence], np.diff(
        sizes_to_offsets(is_first_occurrence)[offsets]
    )


@dataclass(frozen=True)
class LshBanding:
    """A MinHash signature split into ``bands`` of ``rows`` values. Sets that match on any band are candidate pairs."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 192
    ) -> LshBanding:
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                match_prob = threshold**rows
                return cls(
                    (
                        math.ceil(math.log1p(-recall) / math.log1p(-match_prob))
                        if match_prob < 1
                        else 1
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, sets: ShingleSets) -> np.ndarray:
        """Return a 64-bit bucket key per non-empty set and band, hashed from the band's index and MinHash values."""
        values = sets.hashes.astype(np.uint32)
        starts = sets.offsets[:-1][sets.sizes > 0]
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(values * factor, starts)
                for factor in seeds.astype(np.uint32) | 1
            ]
        )
        salted = mix64(minhashes + seeds[:, None]).reshape(
            self.bands, self.rows, len(starts)
        )
        return salted.sum(axis=1).T.astype(np.int64)
