"""Build training sequences from raw documents: language filtering, toxicity filtering, deduplication and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``. Models are trained on and applied to the full output of the previous stage. The
filtering stages preserve their input columns, and every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.llm.jaccard_join import drop_near_duplicates
from tierline.llm.language import filter_by_language, train_profiles
from tierline.llm.queries import read_table, build_sequence_layout
from tierline.llm.toxicity import drop_toxic, train_toxicity
from tierline.runtime import materialize, repartition_across_cores


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the corpus's labelled languages."""
    docs = repartition_across_cores(docs)
    return filter_by_language(docs, train_profiles(docs))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents, labelled or not, whose predicted probability of being toxic exceeds 0.5."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document segment."""
    return build_sequence_layout(docs)


STAGES = [
    ("language_id", known_languages),
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
