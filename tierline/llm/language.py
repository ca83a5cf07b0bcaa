"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of a language or document. The distance from a
document to a language is the sum of its n-grams' rank differences (the out-of-place measure).
An n-gram missing from the language's profile incurs the maximum penalty, the profile size.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tierline.llm.tasks import (
    apply_arrow_udf,
    map_batches,
    get_positions_in_groups,
    slice_texts,
    with_struct_fields,
)
from tierline.llm.text import GOLDEN, CodePointBatch, sanitize_utf8

PREDICTION_SCHEMA = "lang_pred string, score double, margin double"
UNDETERMINED = "und"
MAX_DOCUMENT_NGRAMS = 400

_IN_WORD = r"[\p{L}\p{M}]"
_BETWEEN_WORDS = r"[^\p{L}\p{M}]"

# Tasks flush their buffered counts above this size so that memory use does not grow with the input.
_MAX_BUFFERED_COUNTS = 1 << 21

# Pre-rank each language's n-grams in this many buckets so that only each bucket's top n-grams go to a single task.
_RANKING_BUCKETS = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the 0-based rank of the hashed n-gram ``grams[j]`` in ``languages[i]``, or -1 if absent.

    The last column is a sentinel of -1 values for n-grams that are not in any profile.
    """

    languages: tuple[str, ...]
    grams: pd.Index
    ranks: np.ndarray
    length: int
    longest_gram: int


def train_profiles(
    documents: DataFrame, profile_size: int = 3000, max_ngram_length: int = 3
) -> LanguageProfiles:
    """Rank the ``profile_size`` most frequent n-grams of each language over all ``(text, lang)`` rows.

    N-grams have up to ``max_ngram_length`` characters and come from lower-cased words padded with a space
    on each side. Counts are pre-aggregated before the shuffle, and only the profiles are collected.

    Rows whose ``lang`` is null or ``und`` and texts without letters are ignored. Duplicate rows
    are counted each time. Frequency ties are broken by n-gram hash.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.extend(_count_ngrams_by_language(batch, max_ngram_length))
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from _merge_counts(buffer)
                buffer = []
        yield from _merge_counts(buffer)

    examples = documents.select(
        sanitize_utf8("lang").alias("lang"), sanitize_utf8("text").alias("text")
    )
    partial_counts = map_batches(
        examples.where(col("lang") != UNDETERMINED),
        count_ngrams,
        "lang string, gram long, seen long",
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
    top_per_bucket = _select_top_ngrams(
        totals, profile_size, "lang", col("gram") % _RANKING_BUCKETS
    )
    top_ngrams = _select_top_ngrams(top_per_bucket, profile_size, "lang").toArrow()

    languages, language_idx = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_idx = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(ngrams) + 1), -1, np.int32)
    ranks[language_idx, ngram_idx] = top_ngrams["place"].to_numpy() - 1
    return LanguageProfiles(
        tuple(languages), pd.Index(ngrams), ranks, profile_size, max_ngram_length
    )


def _select_top_ngrams(
    totals: DataFrame, limit: int, *partition_cols: Column | str
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("seen"), "gram")
    )
    return totals.withColumn("place", rank).where(col("place") <= limit)


def with_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    max_document_ngrams: int = MAX_DOCUMENT_NGRAMS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, the language that best matches the top ``max_document_ngrams`` n-grams of the full text.

    ``score`` ranges from 0 (no shared n-grams) to 1 (identical ranking); ``margin`` is its lead over
    the second-best language. Ties go to the language that sorts first.

    All rows are kept and classified by text alone. Texts that are null or have no letters get ``und`` and
    zeros, as do all texts if no language was trained. Existing columns with the output names are replaced.
    """
    return with_struct_fields(
        documents,
        _build_language_column(documents, profiles, max_document_ngrams, text_col),
    )


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep rows whose ``text`` is in a ``wanted`` language (default: any trained language), with columns unchanged.

    Texts without letters are dropped, as are those below ``min_score``, which resemble no trained language.
    If no language was trained and ``wanted`` is None, only texts without letters are dropped.
    """
    if wanted is None and not profiles.languages:
        return documents.where(sanitize_utf8("text").rlike(r"\p{L}"))
    prediction = _build_language_column(
        documents, profiles, MAX_DOCUMENT_NGRAMS, "text"
    )
    is_wanted = prediction["lang_pred"].isin(
        *(profiles.languages if wanted is None else wanted)
    )
    return documents.where(is_wanted & (prediction["score"] >= min_score))


def _build_language_column(
    documents: DataFrame,
    profiles: LanguageProfiles,
    max_document_ngrams: int,
    text_col: str,
) -> Column:
    def predict_batch(texts: pa.Array) -> Iterator[tuple]:
        for rows in slice_texts(texts):
            yield detect_languages(profiles, texts[rows], max_document_ngrams)

    return apply_arrow_udf(
        documents.sparkSession,
        predict_batch,
        PREDICTION_SCHEMA,
        sanitize_utf8(text_col),
    )


def detect_languages(
    profiles: LanguageProfiles, texts: pa.Array, max_document_ngrams: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Compute the three output columns of ``with_language`` for one slice of texts."""
    keys, counts, has_letter = _count_ngrams_by_text(texts, profiles.longest_gram)
    text_idx, ngrams, document_ranks = _build_document_profiles(
        keys, counts, max_document_ngrams
    )
    ngram_idx = profiles.grams.get_indexer(ngrams)
    max_distances = (
        np.maximum(np.bincount(text_idx, minlength=len(texts)), 1) * profiles.length
    )
    # Pad with two rows of zeros so that there is always a best and a second-best score.
    scores = np.zeros((len(profiles.languages) + 2, len(texts)))
    for language_idx, ranks in enumerate(profiles.ranks):
        language_ranks = ranks[ngram_idx]
        rank_distances = np.where(
            language_ranks < 0,
            profiles.length,
            np.minimum(np.abs(language_ranks - document_ranks), profiles.length),
        )
        scores[language_idx] = (
            1 - np.bincount(text_idx, rank_distances, len(texts)) / max_distances
        )
    second_score, best_score = np.sort(scores * has_letter, axis=0)[-2:]
    predicted_idx = np.where(has_letter, scores.argmax(axis=0), len(profiles.languages))
    return (
        pa.array([*profiles.languages, UNDETERMINED]).take(predicted_idx),
        best_score,
        best_score - second_score,
    )


def _hash_ngrams(
    characters: CodePointBatch, max_ngram_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the 32-bit hash at every start position and a mask of valid n-grams."""
    is_letter = characters.matching(_IN_WORD)
    codes = np.where(is_letter, characters.codes, ord(" ")).view(np.uint64)
    hash_state, is_ngram = codes * GOLDEN, is_letter
    yield hash_state >> 32, is_ngram
    for length in range(2, min(max_ngram_length, len(codes)) + 1):
        hash_state = (hash_state[:-1] + codes[length - 1 :]) * GOLDEN
        # Only the first and last characters may be spaces, and at least one character must be a letter.
        is_ngram = (
            is_ngram[:-1] | is_letter[1:]
            if length == 2
            else is_ngram[:-1] & is_letter[length - 2 : -1]
        )
        yield hash_state >> 32, is_ngram


def _count_ngrams_by_text(
    texts: pa.Array, max_ngram_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return packed (text index, n-gram hash) keys, their counts, and a mask of texts that contain a letter."""
    partial_counts, has_letter = [], False
    for characters in CodePointBatch.in_parts(texts, _BETWEEN_WORDS):
        has_letter |= np.logical_or.reduceat(
            characters.matching(r"\p{L}"), characters.offsets[:-1]
        )
        # The newline before each text acts as the leading space of its first word.
        lengths = np.append(np.diff(characters.offsets), 1)
        key_prefixes = np.repeat(
            np.arange(len(lengths), dtype=np.uint64) << 32, lengths
        )
        for hashes, is_ngram in _hash_ngrams(characters, max_ngram_length):
            partial_counts.append(
                np.unique(
                    (hashes | key_prefixes[: len(hashes)])[is_ngram], return_counts=True
                )
            )
        keys, counts = map(np.concatenate, zip(*partial_counts))
        if characters.skipped:
            keys, inverse_idx = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse_idx, counts).astype(np.int64)
        partial_counts = [(keys, counts)]
    return keys, counts, has_letter


def _build_document_profiles(
    keys: np.ndarray, counts: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and rank of each text's ``limit`` most frequent n-grams."""
    # A slice has many short texts or a few long ones, so the text index and count fit in 32 bits together.
    count_bound = int(counts.max(initial=0)) + 1
    sorted_keys = np.sort(
        ((keys >> 32) * count_bound + (count_bound - 1 - counts).astype(np.uint64))
        << 32
        | keys & 0xFFFFFFFF
    )
    text_idx = ((sorted_keys >> 32) // count_bound).view(np.int64)
    ranks = get_positions_in_groups(np.bincount(text_idx))
    top_idx = np.flatnonzero(ranks < limit)
    return (
        text_idx[top_idx],
        (sorted_keys[top_idx] & 0xFFFFFFFF).view(np.int64),
        ranks[top_idx],
    )


def _count_ngrams_by_language(
    batch: pa.RecordBatch, max_ngram_length: int
) -> Iterator[pa.RecordBatch]:
    for language in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        for part in (
            part
            for rows in slice_texts(texts)
            for part in CodePointBatch.in_parts(texts[rows], _BETWEEN_WORDS)
        ):
            for hashes, is_ngram in _hash_ngrams(part, max_ngram_length):
                ngrams, counts = np.unique(
                    hashes.astype(np.uint32)[is_ngram], return_counts=True
                )
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngrams.astype(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, names=["lang", "gram", "seen"])


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    totals = (
        pa.Table.from_batches(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("seen", "sum")])
    )
    return (
        totals.rename_columns({"seen_sum": "seen"})
        .select(["lang", "gram", "seen"])
        .to_batches()
    )
