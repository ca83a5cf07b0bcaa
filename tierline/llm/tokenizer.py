"""Batch encoding with the ``tokenizers`` library, with caching to avoid re-encoding repeated words.

Texts are split into fragments at the tokenizer's own boundaries. Fragments are grouped into batches of
equal byte size regardless of text length, and only those missing from the worker's cache are tokenized.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache, reduce
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer, decoders

from tierline.llm.tasks import (
    to_binary_array,
    flatten_values,
    to_list_array,
    sizes_to_offsets,
)
from tierline.llm.text import GOLDEN, mix64

BATCH_BYTES = 2 << 20

# Per-worker cache size and exclusive limits on a cached fragment's bytes and token ids. Uses 40 MB with 16-bit ids.
_SLOTS, _SLOT_BYTES, _SLOT_IDS = 1 << 20, 24, 8

_FRAGMENTS_PER_CALL = 256

# The published pre-tokenization pattern for lowercasing BPE vocabularies with end-of-word suffixes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Pre-tokenizers that split before whitespace and between a letter and punctuation.
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

# Steps that process the text on each side of those split points independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_SENTENCE_END = regex.compile(r"(\p{Sentence_Terminal}[\p{Pe}\p{Pf}\"']*|\n)\s*$")


def get_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` file, serialized with the tasks so executors need no local copy."""

    definition: str = field(repr=False)

    @classmethod
    def read(cls, path: Path | str) -> Vocabulary:
        return cls(Path(path).read_text(encoding="utf-8"))

    def encoder(self) -> Encoder:
        """Return the encoder, which is cached per process and reused across tasks."""
        return _get_encoder(self.definition)


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str, batch_bytes: int = BATCH_BYTES) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._safe_pairs = _safe_pairs(config)
        self._separator = None
        if self._safe_pairs.any():
            self._separator = _separator(config["added_tokens"])
        self._batch_bytes = batch_bytes
        self.dtype = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._known_keys = np.zeros((_SLOTS, _SLOT_BYTES // 8), np.uint64)
        self._known_ids = np.zeros((_SLOTS, _SLOT_IDS), self.dtype)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without materializing the full token sequences."""
        counts = np.zeros(len(texts), np.int64)
        for fragment_tokens, fragment_indices, text_bounds in self._batches(texts):
            lengths = np.diff(flatten_values(fragment_tokens, self.dtype)[1])
            counts += np.diff(
                sizes_to_offsets(lengths.take(fragment_indices.to_numpy()))[text_bounds]
            )
        return counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offset of each text within it."""
        chunks = [np.empty(0, self.dtype)]
        offsets = np.zeros(len(texts) + 1, np.int64)
        for fragment_tokens, fragment_indices, text_bounds in self._batches(texts):
            token_ids, fragment_offsets = flatten_values(
                fragment_tokens.take(fragment_indices), self.dtype
            )
            chunks.append(token_ids)
            offsets += fragment_offsets[text_bounds]
        return np.concatenate(chunks), offsets

    @cached_property
    def ends_sentence(self) -> np.ndarray:
        """Boolean lookup table of the token ids that end with a newline or sentence-ending punctuation."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        decoder = self._tokenizer.decoder or decoders.ByteLevel()
        vocab = self._tokenizer.get_vocab()
        table = np.zeros(max(vocab.values()) + 1, bool)
        for token, token_id in vocab.items():
            if token.endswith(suffix):
                table[token_id] = bool(
                    _SENTENCE_END.search(decoder.decode([token.removesuffix(suffix)]))
                )
        return table

    def _batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        """Yield each batch's token ids per distinct fragment, dictionary indices, and text offsets into the indices."""
        data, offsets = flatten_values(texts)
        last_split = 0
        for low in range(0, len(data), self._batch_bytes):
            splits = np.append(
                last_split,
                self._cuts(data, offsets, low, min(low + self._batch_bytes, len(data))),
            )
            if len(splits) > 1:
                fragments = to_binary_array(data, splits).dictionary_encode()
                text_bounds = np.searchsorted(splits[:-1], offsets)
                yield self._ids_of(fragments.dictionary), fragments.indices, text_bounds
                last_split = splits[-1]

    def _cuts(
        self, data: np.ndarray, offsets: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        """Return the byte offsets of safe split points and text ends in ``(low, high]``."""
        window = data[low : high + 1].astype(np.uint16)
        is_split = np.zeros(high - low, bool)
        is_split[: len(window) - 1] = self._safe_pairs[window[:-1] << 8 | window[1:]]
        after_multibyte = np.flatnonzero(is_split & (data[low:high] >= 0x80))
        is_split[
            after_multibyte[
                np.isin(data[after_multibyte + low - 1], _UNICODE_SPACE_BYTES)
            ]
        ] = False
        is_split[offsets[(offsets > low) & (offsets <= high)] - low - 1] = True
        return np.flatnonzero(is_split) + low + 1

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return packed token ids for distinct fragments, using a direct-mapped cache that evicts on collision."""
        byte_rows = _to_fixed_width_rows(*flatten_values(fragments), _SLOT_BYTES)
        keys = byte_rows.view(np.uint64)
        slots = (
            reduce(lambda acc, word: mix64(acc + word), keys.T, GOLDEN) % _SLOTS
        ).view(np.int64)
        is_hit = (self._known_keys.take(slots, axis=0) == keys).all(axis=1)
        hits = self._known_ids.take(slots[is_hit], axis=0)
        cached_ids = to_binary_array(
            hits[np.arange(_SLOT_IDS) < hits[:, -1:]],
            sizes_to_offsets(hits[:, -1].astype(int)),
        )

        misses = np.flatnonzero(~is_hit)
        token_ids, offsets = self._encode_apart(
            fragments.take(misses).cast(pa.string())
        )
        id_rows = _to_fixed_width_rows(token_ids, offsets, _SLOT_IDS)
        cacheable = np.flatnonzero(
            (byte_rows[misses, -1] < _SLOT_BYTES) & (id_rows[:, -1] < _SLOT_IDS)
        )
        targets, first = np.unique(slots[misses[cacheable]], return_index=True)
        self._known_keys[targets], self._known_ids[targets] = (
            keys[misses[cacheable[first]]],
            id_rows[cacheable[first]],
        )

        positions = (
            np.where(is_hit, np.cumsum(is_hit), len(cached_ids) + np.cumsum(~is_hit))
            - 1
        )
        return pa.concat_arrays([cached_ids, to_binary_array(token_ids, offsets)]).take(
            positions
        )

    def _encode_apart(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each fragment independently and return the flat token ids and their offsets.

        Where possible, fragments are joined with a special token: the tokenizer encodes the segments between
        special tokens independently, and one long input is cheaper than many short ones.
        """
        if (
            not self._separator
            or pc.any(pc.match_substring(fragments, self._separator["content"])).as_py()
        ):
            return self._library_ids(fragments.to_pylist())
        separator = self._separator["content"]
        groups = to_list_array(
            fragments,
            np.append(
                np.arange(0, len(fragments), _FRAGMENTS_PER_CALL), len(fragments)
            ),
        )
        token_ids, _ = self._library_ids(
            [text + separator for text in pc.binary_join(groups, separator).to_pylist()]
        )
        ends = np.flatnonzero(token_ids == self._separator["id"])
        return np.delete(token_ids, ends), np.append(0, ends - np.arange(len(ends)))

    def _library_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        results = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 16)
        )
        chunks = [
            np.array(result.ids, self.dtype) for result in chain.from_iterable(results)
        ]
        return np.concatenate([np.empty(0, self.dtype), *chunks]), sizes_to_offsets(
            np.fromiter(map(len, chunks), int)
        )


def _to_fixed_width_rows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return one zero-padded row per segment of ``values``. The last column is its length, capped at ``width``."""
    lengths = np.minimum(np.diff(offsets), width)
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    rows *= np.tri(width + 1, width, -1, values.dtype).take(lengths, axis=0)
    rows[:, -1] = lengths
    return rows


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _safe_pairs(definition: dict) -> np.ndarray:
    """Return a mask of the byte pairs that are safe to split. Splitting is disabled for unrecognized tokenizers."""
    is_safe = np.zeros((256, 256), bool)
    steps = _get_stage_steps(
        definition["normalizer"], "normalizers"
    ) + _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")
    added_tokens = definition["added_tokens"]
    if (
        any(_is_known_step(step, _WORD_SPLITTERS) for step in steps)
        and all(
            _is_known_step(step, _WORD_SPLITTERS + _LOCAL_NORMALIZERS) for step in steps
        )
        and not any(step["type"] == "ByteLevel" for step in steps[:-1])
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
    ):
        is_safe[ord(" ") + 1 :, list(b" \t\r\n")] = True
        is_safe[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for token in added_tokens:
            for pair in pairwise(token["content"].encode()):
                is_safe[pair] = False
    return is_safe.ravel()


def _separator(added_tokens: list[dict]) -> dict | None:
    """Find an added token that cannot combine with adjacent text to form another added token."""
    heads, tails = (
        "".join(token["content"][part] for token in added_tokens)
        for part in (slice(-1), slice(1, None))
    )
    candidates = (
        token
        for token in added_tokens
        if token["content"][0] not in tails and token["content"][-1] not in heads
    )
    return next(candidates, None)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _is_known_step(step: dict, known: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in config.items()) for config in known
    )
