"""Predefined corpus jobs. Each takes a Spark session and a directory with a ``TABLE.parquet`` per input table.

    documents    doc_id, text, lang, source, n_chars
    labels       doc_id, toxic
    embeddings   vec_id, embedding

Vocabulary files are read from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, expr

from tierline.llm.dimension_scan import IvfIndex
from tierline.llm.jaccard_join import cluster_near_duplicates
from tierline.llm.language import train_profiles, with_language
from tierline.llm.merge_dropout import PieceModel, with_decoded_text, with_pieces
from tierline.llm.packing import pack_in_order
from tierline.llm.token_counts import with_token_counts
from tierline.llm.token_files import read_token_files, write_token_files
from tierline.llm.tokenizer import Vocabulary, get_vocabulary_path
from tierline.llm.toxicity import train_toxicity, with_toxicity
from tierline.llm.vectors import filter_valid_vectors
from tierline.llm.voronoi_join import voronoi_top_k
from tierline.runtime import repartition_across_cores, new_work_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Every 20th embedding is a query vector, matched to its 20 nearest neighbours among all other embeddings.
IS_QUERY, NEIGHBOURS = "vec_id % 20 = 0", 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(read_table(spark, data_dir, "documents"))


def _is_in_holdout_fold(fold: int, folds: int) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training and used for evaluation."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag offending sentences, holding out a fifth of the labels."""
    is_held_out = _is_in_holdout_fold(0, folds=5)
    labels = read_table(spark, data_dir, "labels")
    model = train_toxicity(
        read_table(spark, data_dir, "documents"), labels.filter(~is_held_out)
    )
    scored = with_toxicity(_read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "offending"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and score each document's language, holding out a third of the language labels."""
    is_held_out = _is_in_holdout_fold(1, folds=3)
    documents = _read_documents(spark, data_dir)
    predictions = with_language(
        documents, train_profiles(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct matches, based on five-word shingles."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "links"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact nearest neighbours by inner product, after quantising each component to ``floor(64 * x)``."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    quantised = vectors.selectExpr(
        "id AS vec_id", "transform(vector, x -> floor(64 * double(x))) AS embedding"
    )
    return voronoi_top_k(quantised.filter(IS_QUERY), quantised, NEIGHBOURS)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an IVF index and find approximate nearest neighbours by inner product, with exact scores."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return IvfIndex.build(embeddings, new_work_folder(spark)).search(
        embeddings.filter(IS_QUERY), NEIGHBOURS
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed a 512-token context."""
    vocabulary = Vocabulary.read(get_vocabulary_path(BYTE_VOCABULARY))
    counts = with_token_counts(_read_documents(spark, data_dir), vocabulary, limit=512)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files, then read back each document's position and checksum."""
    output_dir = new_work_folder(spark)
    vocabulary = Vocabulary.read(get_vocabulary_path(BYTE_VOCABULARY))
    write_token_files(
        _read_documents(spark, data_dir), output_dir, vocabulary, end_id=0
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def build_sequence_layout(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into 2048-token sequences and return one row per piece, with its position and checksum."""
    pieces = pack_in_order(
        documents,
        Vocabulary.read(get_vocabulary_path(WORD_VOCABULARY)),
        end_id=1,
        window=2048,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, in order, into training sequences that end at document or sentence boundaries."""
    return build_sequence_layout(_read_documents(spark, data_dir))


def dropout_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document for one epoch with a BPE-dropout of 0.1, and report whether the round trip is lossless."""
    model = PieceModel.read(get_vocabulary_path(PIECE_MODEL))
    decoded = with_decoded_text(
        with_pieces(_read_documents(spark, data_dir), model, dropout=0.1, seed=0), model
    )
    checked = decoded.withColumns(
        {"n_pieces": array_size("piece_ids"), "lossless": expr("decoded <=> text")}
    )
    return checked.select("doc_id", "piece_ids", "n_pieces", "lossless")
