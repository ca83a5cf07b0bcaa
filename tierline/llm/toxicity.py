"""Sentence-level toxicity detection with a model trained on document-level labels.

This is multiple-instance learning with a noisy-OR: a document is a bag of sentences and is toxic if any
sentence is. A logistic model over words and word stems assigns each sentence a probability ``p``, and

    P(document is toxic) = 1 - (1 - leak) * product(1 - p)

The leak probability accounts for toxic labels that no sentence explains. Weights are non-negative and a
sentence with no weighted features has ``p = 0``, so length alone never makes a document toxic
and surrounding clean text cannot dilute a toxic sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from tierline.llm.sampling import sample_bottom_k
from tierline.llm.tasks import (
    ROW_BYTES,
    apply_arrow_udf,
    to_list_array,
    slice_texts,
    with_struct_fields,
)
from tierline.llm.text import CodePointBatch, sanitize_utf8
from tierline.runtime import cached

SCORES_SCHEMA = "score double, predicted int, offending array<struct<start: int, length: int, score: double>>"

# A stem is a prefix of a longer word. Stems let the model generalize to inflections and misspellings.
STEM_LENGTHS = range(3, 9)

# The total feature weight at which a sentence's toxicity probability is about 0.5.
EVIDENCE_THRESHOLD = 6.0

# L2 penalty. Spreads weight across co-occurring toxic terms so that each is also detected on its own.
_SHRINKAGE = 0.02

_STEPS, _STEP_SIZE = 300, 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed ``features``, their positive ``weights``, and ``leak``, the baseline probability of a toxic label."""

    features: np.ndarray
    weights: np.ndarray
    leak: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 24 << 20,
    l1_penalty: float = 0.2,
) -> ToxicityModel:
    """Fit a model to ``(doc_id, text)`` rows and their ``(doc_id, toxic)`` labels.

    Training uses complete texts sampled by id hash, up to ``max_documents`` and ``max_bytes``; each class
    may use half of each limit. ``l1_penalty`` applies to a feature whose association with the labels is
    at chance level; more significant features are penalized less, and less significant ones more.

    Null ids and null labels are ignored. A document with conflicting labels is treated as toxic. Texts
    are deduplicated and labeled toxic if at least half of their copies are, so duplicates give a
    mislabeled text no extra weight. If all examples have the same class, the model always predicts it.
    """
    sample = _sample_training_data(
        documents, labels, max_documents // 2, max_bytes // 2
    )
    return fit_noisy_or(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), l1_penalty
    )


def with_toxicity(
    df: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add each document's ``score``, ``predicted`` (1 if ``score >= threshold``) and ``offending`` sentences.

    ``offending`` lists the sentences that reach the threshold, falling back to the top-scoring ones if a
    toxic document has none. Each has a zero-based ``start`` and a ``length`` in characters, and its own score.

    All rows are kept and scored on their text only. Null and empty texts get the model's leak probability.
    Existing columns are preserved, except that those with an output column's name are overwritten.
    """
    return with_struct_fields(df, _scores(df, model, threshold, text_col))


def drop_toxic(
    df: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``with_toxicity`` scores below ``threshold``, with their columns unchanged."""
    return df.where(_scores(df, model, threshold, text_col)["predicted"] == 0)


def _scores(
    df: DataFrame, model: ToxicityModel, threshold: float, text_col: str
) -> Column:
    def score_batch(texts: pa.Array) -> Iterator[tuple]:
        for rows in slice_texts(texts):
            yield score_texts(model, texts[rows], threshold)

    return apply_arrow_udf(
        df.sparkSession, score_batch, SCORES_SCHEMA, sanitize_utf8(text_col)
    )


def score_texts(
    model: ToxicityModel, texts: pa.Array, threshold: float
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Compute the three output columns of ``with_toxicity`` for a batch of texts."""
    features = pd.Index(model.features)
    candidates = []
    for sentences in map(
        _Sentences, CodePointBatch.in_parts(texts, r"\n|\p{Sentence_Terminal} ")
    ):
        sentence_idx, feature_idx = sentences.occurrences(features)
        matched, inverse = np.unique(sentence_idx, return_inverse=True)
        candidates.append(
            (
                *sentences.places(matched),
                _compute_hazard(np.bincount(inverse, model.weights[feature_idx])),
            )
        )
    doc_idx, starts, lengths, hazards = map(np.concatenate, zip(*candidates))

    scores = 1 - (1 - model.leak) * np.exp(-np.bincount(doc_idx, hazards, len(texts)))
    probs = -np.expm1(-hazards)
    max_probs = np.zeros(len(texts))
    np.maximum.at(max_probs, doc_idx, probs)
    flagged = np.flatnonzero(
        probs
        >= np.where(scores >= threshold, np.minimum(max_probs, threshold), np.inf)[
            doc_idx
        ]
    )
    spans = pa.StructArray.from_arrays(
        [starts[flagged], lengths[flagged], probs[flagged]],
        ["start", "length", "score"],
    )
    offending = to_list_array(
        spans, np.searchsorted(doc_idx[flagged], np.arange(len(texts) + 1))
    )
    return scores, (scores >= threshold).astype(np.int32), offending


def fit_noisy_or(
    texts: pa.Array, is_toxic: np.ndarray, l1_penalty: float
) -> ToxicityModel:
    """Maximize the penalized likelihood of the document labels with projected Adam steps."""
    features, log_likelihood_ratios = _select_candidate_features(texts, is_toxic)
    if features.empty:
        return ToxicityModel(
            features.to_numpy(),
            np.empty(0),
            float(is_toxic.mean()) if len(texts) else 0.0,
        )
    sentence_idx = []
    feature_idx = []
    doc_idx = []
    n_sentences = 0
    for doc_offset, sentences in _iter_sentence_batches(texts):
        batch_sentence_idx, batch_feature_idx = sentences.occurrences(features)
        matched, inverse = np.unique(batch_sentence_idx, return_inverse=True)
        sentence_idx.append(inverse + n_sentences)
        feature_idx.append(batch_feature_idx)
        doc_idx.append(sentences.documents[matched] + doc_offset)
        n_sentences += len(matched)
    sentence_idx, feature_idx, doc_idx = map(
        np.concatenate, (sentence_idx, feature_idx, doc_idx)
    )

    # Among n uninformative features, one reaches a log-likelihood ratio of about log(n) by chance.
    penalties = l1_penalty * (np.log1p(len(features)) / log_likelihood_ratios) ** 2
    weights, first_moment, second_moment = np.zeros((3, len(features)))
    leak = is_toxic.mean() / 2
    for step in range(1, _STEPS + 1):
        evidence = np.bincount(sentence_idx, weights[feature_idx], n_sentences)
        clean_probs = (1 - leak) * np.exp(
            -np.bincount(doc_idx, _compute_hazard(evidence), len(texts))
        )
        doc_gradient = np.where(is_toxic, -clean_probs / (1 - clean_probs), 1.0)
        sentence_gradient = doc_gradient[doc_idx] / (
            1 + np.exp(EVIDENCE_THRESHOLD - evidence)
        )
        gradient = np.bincount(
            feature_idx, sentence_gradient[sentence_idx], len(features)
        )
        # Warm up the penalty; applying it in full from the first step would keep every weight at zero.
        gradient += (penalties + _SHRINKAGE * weights) * min(
            1.0, (3 * step / _STEPS) ** 3
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        learning_rate = _STEP_SIZE * min(1.0, 3 * (1 - step / _STEPS))
        weights = np.maximum(
            weights - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-12), 0
        )
        # Re-estimate the leak from the expected number of toxic labels it explains.
        leak = np.clip(
            np.sum(leak / (1 - clean_probs[is_toxic])) / len(texts), 1e-4, 0.999
        )
    return ToxicityModel(
        features.to_numpy()[weights > 0], weights[weights > 0], float(leak)
    )


def _compute_hazard(evidence: np.ndarray) -> np.ndarray:
    """Compute ``-log(1 - p)`` from each sentence's summed weights. Hazards are additive under the noisy-OR."""
    return np.logaddexp(0, evidence - EVIDENCE_THRESHOLD) - np.logaddexp(
        0, -EVIDENCE_THRESHOLD
    )


def _iter_sentence_batches(texts: pa.Array) -> Iterator[tuple[int, _Sentences]]:
    """Yield the start index and the sentences of each slice of ``texts``."""
    return (
        (rows.start, _Sentences(CodePointBatch.of(texts[rows].to_pylist())))
        for rows in slice_texts(texts)
    )


def _select_candidate_features(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Select features found in at least two toxic documents, at four or more times their rate in clean ones.

    Also return each feature's log-likelihood ratio, comparing the toxic rate of its documents with the overall rate.
    """
    toxic_features = [
        pd.unique(sentences.features)
        for _, sentences in _iter_sentence_batches(texts.filter(is_toxic))
    ]
    features = pd.Index(
        np.unique(np.concatenate([np.empty(0, np.uint64), *toxic_features]))
    )
    doc_freqs = np.zeros((2, len(features)), np.int64)
    for doc_offset, sentences in _iter_sentence_batches(texts):
        doc_idx, feature_idx = sentences.occurrences(features, per_document=True)
        np.add.at(
            doc_freqs, (is_toxic[doc_idx + doc_offset].astype(np.intp), feature_idx), 1
        )
    clean_freq, toxic_freq = doc_freqs
    class_counts = np.bincount(is_toxic, minlength=2)
    is_candidate = (toxic_freq >= 2) & (
        toxic_freq * class_counts[0] >= np.maximum(4 * clean_freq * class_counts[1], 1)
    )
    observed = doc_freqs[:, is_candidate]
    expected = np.outer(class_counts, observed.sum(axis=0)) / len(texts)
    return features[is_candidate], (
        observed * np.log(np.maximum(observed, 1) / expected)
    ).sum(axis=0)


class _Sentences:
    """Sentence boundaries and hashed ``features`` for a batch of texts.

    ``documents`` maps each sentence to its document, and ``owners`` maps each feature to its sentence.
    A sentence ends at a newline, or at terminal punctuation that is non-ASCII or followed by whitespace.
    """

    def __init__(self, batch: CodePointBatch) -> None:
        codes = batch.codes
        terminators = np.flatnonzero(batch.matching(r"[\p{Sentence_Terminal}\n]"))
        is_newline = codes[terminators] == ord("\n")
        is_end = (
            is_newline
            | (codes[terminators] > 127)
            | (codes.take(terminators + 1, mode="clip") <= ord(" "))
        )
        boundaries = (terminators + ~is_newline)[is_end]

        starts, ends = batch.runs(r"[\p{L}\p{M}\p{N}]")
        next_boundary = np.searchsorted(boundaries, starts, "right")
        is_first_word = np.diff(next_boundary, prepend=-1) > 0
        self._starts = starts[is_first_word]
        self._ends = boundaries[next_boundary[is_first_word]]
        self._origins = batch.offsets - batch.skipped
        self.documents = np.searchsorted(batch.offsets, self._starts, "right") - 1

        word_to_sentence = np.cumsum(is_first_word, dtype=np.int32) - 1
        sentence_idx = [word_to_sentence]
        features = [batch.hashes(starts, ends)]
        for length in STEM_LENGTHS:
            word_idx = np.flatnonzero(ends - starts > length)
            sentence_idx.append(word_to_sentence[word_idx])
            features.append(~batch.hashes(starts[word_idx], starts[word_idx] + length))
        self.owners = np.concatenate(sentence_idx)
        self.features = np.concatenate(features)

    def occurrences(
        self, known: pd.Index, per_document: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct pairs of sentence index (document index if ``per_document``) and ``known`` feature index."""
        feature_idx = known.get_indexer(self.features)
        sentence_idx = self.owners[feature_idx >= 0].astype(np.int64)
        pairs = pd.unique(
            (self.documents[sentence_idx] if per_document else sentence_idx) << 32
            | feature_idx[feature_idx >= 0]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def places(
        self, sentence_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, start offset within the document, and length of each given sentence."""
        doc_idx = self.documents[sentence_idx]
        starts = self._starts[sentence_idx]
        return (
            doc_idx,
            np.int32(starts - self._origins[doc_idx]),
            np.int32(self._ends[sentence_idx] - starts),
        )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, class_rows: int, class_bytes: int
) -> pa.Table:
    """Collect a sample of ``(text, toxic)`` rows. Ids are sampled first so only sampled texts are shuffled."""
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    matched_labels_df = doc_labels_df.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    with cached(matched_labels_df):
        class_dfs = map(matched_labels_df.where, ("toxic", "NOT toxic"))
        toxic_df, clean_df = (
            sample_bottom_k(df, class_rows, df.count(), "doc_id") for df in class_dfs
        )
        texts_df = documents.select(
            "doc_id", coalesce(sanitize_utf8("text"), lit("")).alias("text")
        )
        sampled_df = texts_df.join(broadcast(toxic_df.union(clean_df)), "doc_id")
        deduplicated_df = sampled_df.groupBy("text").agg(
            expr("avg(int(toxic)) >= 0.5 AS toxic")
        )
        with cached(deduplicated_df.withColumn("draw", xxhash64("text"))) as hashed_df:
            sizes_df = hashed_df.select(
                "draw",
                "toxic",
                (octet_length("text") + ROW_BYTES).cast("long").alias("bytes"),
            )
            sizes_pdf = (
                sizes_df.orderBy("draw").limit(2 * class_rows).toArrow().to_pandas()
            )
            sizes_pdf = sizes_pdf[sizes_pdf["bytes"] <= class_bytes]
            selected_hashes = sizes_pdf["draw"][
                sizes_pdf.groupby("toxic")["bytes"].cumsum() <= class_bytes
            ]
            selected_df = documents.sparkSession.createDataFrame(
                pa.table({"draw": pa.array(selected_hashes, pa.int64())})
            )
            return (
                hashed_df.join(broadcast(selected_df), "draw").toArrow().sort_by("draw")
            )
