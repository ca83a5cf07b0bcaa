"""Tests for the built-in corpus jobs and the pipeline, using the sample tables."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import encode_with_reference, vocabulary
from tests.support import to_multiset, create_df, get_sample_dir
from tierline.llm import queries, queries_sql
from tierline.runtime import materialize


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_dir("sf0.01")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            queries.exact_neighbours,
            queries_sql.QUANTISED_TOP_PRODUCTS,
            id="neighbours",
        ),
        pytest.param(
            queries.near_duplicate_classes, queries_sql.JACCARD_CLASSES, id="classes"
        ),
    ],
)
def test_exact_jobs_match_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        assert to_multiset(job(spark, data_dir)) == Counter(conn.sql(sql).fetchall())


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(predictions_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_token_index_checksums_match_reference_tokenizer(spark):
    data_dir = get_sample_dir("sf0.001")
    vocab = vocabulary(queries.BYTE_VOCABULARY)
    expected, offset = Counter(), 0
    for row in (
        queries.read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*encode_with_reference(vocab, row.text), 0], "<u4")
        expected[row.doc_id, offset, len(ids), zlib.crc32(ids)] += 1
        offset += len(ids)
    assert to_multiset(queries.token_file_index(spark, data_dir)) == expected


def test_pipeline_drops_expected_rows_per_stage_and_packs_the_rest(spark, data_dir):
    sample_df = queries.read_table(spark, data_dir, "documents")
    labelled_df = sample_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).filter("lang = 'en' AND quality = 1")
    clean_doc, toxic_doc = (
        labelled_df.filter(f"toxic = {n} AND n_chars > 3000").orderBy("doc_id").first()
        for n in (0, 1)
    )
    reversed_text = " ".join(clean_doc.text.split()[::-1])
    # Inject null, empty and letter-free texts, unlabelled toxic text, exact and near duplicates, and a repeated clean row.
    texts = [
        None,
        "",
        "12 34",
        toxic_doc.text.upper(),
        clean_doc.text,
        f"{clean_doc.text} and more",
        reversed_text * 100,
    ]
    injected_rows = [
        (10_000 + i, text, None, None, None) for i, text in enumerate(texts)
    ]
    docs_df = sample_df.union(
        create_df(spark, sample_df.schema, [*injected_rows, injected_rows[-1]])
    ).selectExpr("*", "'other' AS score")

    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == [*sample_df.columns, "score"]
        remaining_ids_by_stage.append(
            sorted(
                row.doc_id - 10_000
                for row in docs_df.filter("doc_id >= 10000").collect()
            )
        )
    assert remaining_ids_by_stage == [[3, 4, 5, 6, 6], [4, 5, 6, 6], [6]]
    assert docs_df.count() > 0.7 * sample_df.count()
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert to_multiset(packed_df.filter("start = 0"), "doc_id") == to_multiset(
        docs_df, "doc_id"
    )


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
