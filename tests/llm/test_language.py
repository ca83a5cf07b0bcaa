from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import documents, odd_rows, generate_text
from tests.support import to_multiset, create_df
from tierline.llm.language import (
    detect_languages,
    filter_by_language,
    train_profiles,
    with_language,
)
from tierline.llm.text import GOLDEN

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ta ke mi no su ra the ing er on",
    "bb": "sch ung ei ä be ta ke er",
    "cc": "да ни ко ст ов ра",
}
TRAINING_EXAMPLES = [
    (generate_text(seed, 150, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(10)
]


@pytest.fixture(scope="module")
def profiles(spark):
    unusable_examples = [(None, "aa"), ("123", "dd"), ("qqq", None), ("qqq", "und")]
    return train_profiles(
        create_df(
            spark, "text string, lang string", TRAINING_EXAMPLES + unusable_examples
        ).repartition(3),
        300,
        4,
    )


def rank_ngrams(text: str, top_k: int) -> dict[str, int]:
    def hash_ngram(ngram: str) -> int:
        state = 0
        for character in ngram:
            state = (state + ord(character)) * int(GOLDEN) % (1 << 64)
        return state >> 32

    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], hash_ngram(ngram)))
    return {ngram: rank for rank, ngram in enumerate(ranked[:top_k])}


def test_scores_match_reference_out_of_place_distances(profiles):
    reference_profiles = {
        lang: rank_ngrams(
            " ".join(t for t, label in TRAINING_EXAMPLES if label == lang), 300
        )
        for lang in SYLLABLES
    }
    texts = [
        generate_text(50, size, syllables).title()
        for syllables in SYLLABLES.values()
        for size in (1, 8, 400)
    ]
    batches = texts, [generate_text(51, 70_000)]
    predictions = [
        row
        for batch in batches
        for row in zip(batch, *detect_languages(profiles, pa.array(batch), 100))
    ]
    for text, language, score, _ in predictions:
        doc_profile = rank_ngrams(text, 100)
        distances = {
            lang: sum(
                abs(ranks[ngram] - rank) if ngram in ranks else 300
                for ngram, rank in doc_profile.items()
            )
            for lang, ranks in reference_profiles.items()
        }
        assert language.as_py() == min(distances, key=distances.get)
        assert score == pytest.approx(
            1 - min(distances.values()) / (300 * len(doc_profile))
        )


def test_detection_uses_full_text_not_just_prefix(spark, profiles):
    text = f"{generate_text(1, 3000, SYLLABLES['aa'])} {generate_text(2, 80_000, SYLLABLES['bb'])}"
    assert (
        with_language(documents(spark, [(1, text)]), profiles).first().lang_pred == "bb"
    )


def test_handles_edge_case_rows(spark, profiles):
    rows = [*odd_rows(), (2000, "12 + 3"), (2001, "́"), (2002, "日本語")]
    predictions = with_language(
        documents(spark, rows, "score", "lang_pred"), profiles
    ).collect()
    assert profiles.languages == ("aa", "bb", "cc")
    assert len(predictions) == len(rows) and all(
        0 <= row.margin <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1000,
        1001,
        1002,
        2000,
        2001,
    }
    assert [
        (row.lang_pred, row.score) for row in predictions if row.doc_id == 2002
    ] == [("aa", 0)]


def test_filter_keeps_trained_or_requested_languages(spark, profiles):
    texts = [
        *(generate_text(70, 90, syllables) for syllables in SYLLABLES.values()),
        None,
        "42",
        "日本語",
    ]
    docs_df = documents(spark, list(enumerate(texts)), "score")
    assert to_multiset(filter_by_language(docs_df, profiles)) == to_multiset(
        docs_df.filter("doc_id < 3")
    )
    assert to_multiset(
        filter_by_language(docs_df, profiles, wanted=["bb"])
    ) == to_multiset(docs_df.filter("doc_id = 1"))


def test_handles_empty_training_set(spark):
    empty_profiles = train_profiles(create_df(spark, "text string, lang string", []))
    assert (
        with_language(documents(spark, [(1, "words")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert to_multiset(
        filter_by_language(documents(spark, [(1, "words"), (2, "12")]), empty_profiles),
        "doc_id",
    ) == {(1,): 1}
    assert with_language(documents(spark, []), empty_profiles).isEmpty()
