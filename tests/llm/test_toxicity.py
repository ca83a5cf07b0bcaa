"""Tests for the toxicity classifier, using made-up insults injected into synthetic text."""

from __future__ import annotations

import pytest

from tests.llm.corpus import documents, odd_rows, generate_text
from tests.support import to_multiset, create_df
from tierline.llm.toxicity import drop_toxic, train_toxicity, with_toxicity

INSULTS = ["blorg", "snarfle", "snarfling", "snarfer", "grumpus"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    rows = [
        (
            n,
            f"{generate_text(n, 80)} {'' if n % 4 else INSULTS[n // 4 % 5]} {generate_text(n + 500, 80)}",
        )
        for n in range(400)
    ]
    return rows, [(n, int(n % 4 == 0)) for n in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_corpus()
    edge_case_labels = [(None, 1), (900, None), (901, 1), (902, 0), (0, 0), labels[4]]
    corpus_df = documents(
        spark,
        [*rows, rows[0], (900, "blorg"), (901, None), (None, "x")],
        "toxic",
        "draw",
    )
    return train_toxicity(
        corpus_df, create_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


def test_locates_toxic_sentences_using_only_document_labels(spark, model):
    text = f"İ😀 {generate_text(2000, 300)}. You are a BLORG! {generate_text(2001, 90_000)}\nsuch snarfish ra\nTake no mike."
    scored_row = with_toxicity(documents(spark, [(1, text)]), model).first()
    assert scored_row.predicted == 1
    sentences = [
        text[span.start : span.start + span.length] for span in scored_row.offending
    ]
    assert sentences == ["You are a BLORG!", "such snarfish ra"]


def test_sentence_scores_combine_with_noisy_or(spark, model):
    texts = ["", "a blorg.", "the grumpus.", "a blorg. the grumpus."]
    scored_df = with_toxicity(documents(spark, list(enumerate(texts))), model)
    p_clean_empty, p_clean_first, p_clean_second, p_clean_both = (
        1 - row.score for row in scored_df.collect()
    )
    assert p_clean_both == pytest.approx(p_clean_first * p_clean_second / p_clean_empty)


def test_non_toxic_edge_cases_are_retained_regardless_of_length(spark, model):
    df = documents(spark, odd_rows(), "score", "predicted")
    scored_rows = with_toxicity(df, model).collect()
    assert len(scored_rows) == len(odd_rows())
    assert all(
        0 <= row.score < 0.1 and row.predicted == 0 and row.offending == []
        for row in scored_rows
    )
    assert to_multiset(
        drop_toxic(df.union(documents(spark, [(7, "grumpus")], "a", "b")), model)
    ) == to_multiset(df)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows, labels = make_labelled_corpus()
    corpus_df, labels = documents(spark, rows), create_df(spark, LABELS_SCHEMA, labels)
    first_model, second_model = (
        train_toxicity(
            corpus_df.repartition(n), labels, max_documents=100, max_bytes=60_000
        )
        for n in (1, 5)
    )
    assert (
        len(first_model.weights)
        and first_model.weights.tolist() == second_model.weights.tolist()
    )
    assert not len(train_toxicity(corpus_df, labels, max_bytes=3000).weights)


def test_mislabelled_duplicates_do_not_bias_predictions(spark):
    rows, labels = make_labelled_corpus()
    duplicate_ids = range(1000, 1200)
    corpus_df = documents(
        spark, rows + [(n, "Lovely weather today.") for n in duplicate_ids]
    )
    model = train_toxicity(
        corpus_df,
        create_df(spark, LABELS_SCHEMA, labels + [(n, 1) for n in duplicate_ids]),
    )
    scored_df = with_toxicity(
        documents(spark, [(1, "Lovely weather again today."), (2, "You blorg.")]), model
    )
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {1: 0, 2: 1}


def test_score_is_one_without_non_toxic_examples(spark):
    df = documents(spark, [(1, "a blorg"), (2, "the blorg"), (3, None)])
    scored_df = with_toxicity(
        df, train_toxicity(df, create_df(spark, LABELS_SCHEMA, [(1, 1), (2, 1)]))
    )
    assert [row.score for row in scored_df.collect()] == [1, 1, 1]


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "one class"])
def test_score_is_zero_without_toxic_examples(spark, labels):
    df = documents(spark, [(1, "blorg")])
    assert (
        with_toxicity(df, train_toxicity(df, create_df(spark, LABELS_SCHEMA, labels)))
        .first()
        .score
        == 0
    )


def test_empty_corpus_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert with_toxicity(
        empty_df, train_toxicity(empty_df, create_df(spark, LABELS_SCHEMA, [(1, 1)]))
    ).isEmpty()
