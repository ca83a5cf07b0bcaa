"""Jaccard similarity self-join of documents on word n-grams (shingles), using MinHash LSH.

1. A single scan computes each document's shingle set fingerprint and band hashes. Documents
   with identical sets are deduplicated, keeping the lowest id.
2. A shuffle on the band hashes finds each bucket's *anchor*, its lowest id.
3. Texts with a hot anchor are first compared with that anchor only. Those within half the maximum
   distance form a *ball*: by the triangle inequality they all match each other, so a large group
   of near-duplicates costs one comparison per text.
4. Each text is shuffled once per distinct anchor, not once per band or candidate pair. A hot anchor
   is split into blocks, and each pair of blocks forms a tile unless both belong to the anchor's ball.
5. Each tile computes exact similarity for the pairs whose first shared bucket has its anchor, so every
   candidate pair is verified exactly once. It emits a count and one edge per text rather than all pairs.
6. The connected components of those edges are the near-duplicate clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    map_from_entries,
    struct,
    to_json,
    when,
    xxhash64,
)

from tierline.llm.minhash import LshBanding, ShingleSets
from tierline.llm.tasks import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    slice_texts,
    with_arrow_udf_columns,
)
from tierline.llm.text import sanitize_utf8
from tierline.operators.graphs import connected_components
from tierline.runtime import materialize

# Approximate maximum number of texts and shingles per block.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20

# Broadcast up to this many ids when filtering documents; use a shuffle join above that.
MAX_BROADCAST_IDS = 4_000_000

_EDGES_SCHEMA = "node long, other long, links long"


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    recall: float = 0.9999,
    count_links: bool = True,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows whose word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per id: ``class_id``, the lowest id in its connected component; ``links``, the
    number of direct matches, including exact duplicates; ``copy_of``, the lowest id with the same
    shingles; and ``n_rows``, the row count for this id. There are no false positives. A pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs far more reliably. If ``count_links``
    is false, ``links`` is omitted and a ball may include every text that matches its centre.

    Texts that are null or have no words match nothing. Rows with the same id are treated as one
    document, represented by the text with the lowest hash. Rows with a null id are dropped.
    Empty input returns no rows, and other columns are ignored.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    ).dropna(subset="doc_id")
    texts = texts.withColumn("variant", xxhash64("text"))
    banding = LshBanding.for_recall(threshold, recall)
    signatures = materialize(
        _with_signatures(texts, shingle_size, banding).drop("text")
    )

    canonical_text = F.min(struct("variant", "fingerprint", "size")).alias("text")
    unique_docs = (
        signatures.groupBy("doc_id")
        .agg(canonical_text, F.count("*").alias("n_rows"))
        .select("doc_id", "text.*", "n_rows")
    )
    canonical_doc = F.min(struct("doc_id", "variant", "size")).alias("lowest")
    fingerprint_groups = (
        unique_docs.filter("size > 0")
        .groupBy("fingerprint")
        .agg(canonical_doc, F.count("*").alias("copies"))
    )
    unique_sets = materialize(
        fingerprint_groups.select("fingerprint", "lowest.*", "copies")
    )

    doc_anchors = materialize(
        _compute_bucket_anchors(signatures, unique_sets, banding).join(
            unique_sets.drop("fingerprint"), "doc_id"
        )
    )
    candidate_texts = _filter_by_ids(texts, doc_anchors, "left_semi").dropDuplicates(
        ["doc_id", "variant"]
    )
    load = expr(
        f"least(greatest(size, {BLOCK_SHINGLES // block_texts}), {BLOCK_SHINGLES})"
    )
    candidates = materialize(
        doc_anchors.join(candidate_texts, ["doc_id", "variant"]).withColumn(
            "load", load
        )
    )
    balls = materialize(
        _assign_anchor_balls(
            candidates, shingle_size, (1 + threshold) / 2 if count_links else threshold
        )
    )

    def verify(tile_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _verify_tile(
            *(part.as_py() for part in tile_key), rows, shingle_size, threshold
        )

    tiles = _tiles(candidates.join(balls.drop("copies"), "doc_id", "left")).groupBy(
        "anchor", "low", "high"
    )
    edges = materialize(
        tiles.applyInArrow(verify, _EDGES_SCHEMA).union(_build_intra_ball_edges(balls))
    )
    clusters = (
        unique_sets.withColumnRenamed("doc_id", "node")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(edges.select("node", "other")), "node", "left")
        .selectExpr(
            "fingerprint",
            "node",
            "component",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    # Here and below, skewed keys join against a materialized or freshly shuffled side so that AQE can split them.
    result_df = unique_docs.join(clusters, "fingerprint", "left").selectExpr(
        "doc_id",
        "coalesce(component, node, doc_id) AS class_id",
        "coalesce(links, 0) AS links",
        "coalesce(node, doc_id) AS copy_of",
        "n_rows",
    )
    return result_df if count_links else result_df.drop("links")


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Keep the row with the lowest id in each ``cluster_near_duplicates`` cluster, preserving all columns.

    Rows with a null id cannot be told apart, so they are all kept.
    """
    clusters = cluster_near_duplicates(
        documents, threshold, shingle_size, count_links=False
    )
    duplicates = materialize(
        clusters.filter("class_id != doc_id OR n_rows > 1").select("doc_id", "class_id")
    )
    unique_docs = _filter_by_ids(documents, duplicates, "left_anti")
    repeated_ids = duplicates.filter("class_id = doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    text_hash = xxhash64(sanitize_utf8("text")).alias("variant")
    repeated_rows = _filter_by_ids(documents, repeated_ids, "left_semi").select(
        struct("*").alias("row"), text_hash
    )
    row_number = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy("variant", to_json("row"))
    )
    return unique_docs.union(
        repeated_rows.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def _filter_by_ids(documents: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Return documents whose id is (``left_semi``) or is not (``left_anti``) in ``lookup_df``."""
    ids = lookup_df.select("doc_id")
    ids = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return documents.alias("documents").join(
        ids.alias("ids"), expr("documents.doc_id = ids.doc_id"), how
    )


def _with_signatures(
    texts: DataFrame, shingle_size: int, banding: LshBanding
) -> DataFrame:
    def compute_signatures(batch: pa.Array) -> Iterator[tuple]:
        for rows in slice_texts(batch):
            shingle_sets = ShingleSets.of(batch[rows], shingle_size)
            nonempty_offsets = sizes_to_offsets(shingle_sets.sizes > 0)
            buckets = to_list_array(
                banding.buckets(shingle_sets).ravel(), nonempty_offsets * banding.bands
            )
            yield to_binary_array(
                shingle_sets.fingerprints().ravel(), nonempty_offsets * 2
            ), shingle_sets.sizes, buckets

    return with_arrow_udf_columns(
        texts,
        compute_signatures,
        "fingerprint binary, size long, buckets array<long>",
        "text",
    )


def _compute_bucket_anchors(
    signatures: DataFrame, unique_sets: DataFrame, banding: LshBanding
) -> DataFrame:
    """Return ``(doc_id, anchors)``, with one anchor per band, for distinct shingle sets that share any bucket."""
    unique_signatures = signatures.join(
        unique_sets, ["doc_id", "variant"], "left_semi"
    ).dropDuplicates(["doc_id", "variant"])
    doc_buckets = materialize(unique_signatures.select("doc_id", "buckets"))
    band_buckets = doc_buckets.selectExpr(
        "doc_id", "posexplode(buckets) AS (band, bucket)"
    )
    id_ranges = band_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), F.max("doc_id").alias("highest")
    )
    shared_buckets = materialize(id_ranges.filter("anchor < highest").drop("highest"))
    anchor_by_band = map_from_entries(collect_list(struct("band", "anchor"))).alias(
        "found"
    )
    anchors_expr = f"transform(sequence(0, {banding.bands - 1}), band -> coalesce(try_element_at(found, band), doc_id))"
    return (
        band_buckets.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(anchor_by_band)
        .selectExpr("doc_id", f"{anchors_expr} AS anchors")
    )


def _explode_anchors(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("anchor", explode(array_distinct("anchors")))


def _assign_anchor_balls(
    candidates: DataFrame, shingle_size: int, min_similarity: float
) -> DataFrame:
    """Return ``(doc_id, ball, copies)`` for texts that meet ``min_similarity`` to ``ball``, their lowest hot anchor."""

    def compute_similarities(
        texts: pa.Array, anchor_texts: pa.Array
    ) -> Iterator[tuple]:
        encoded_anchors = anchor_texts.dictionary_encode()
        shingle_sets = ShingleSets.of(
            pa.concat_arrays([texts, encoded_anchors.dictionary]), shingle_size
        )
        yield (
            shingle_sets.similarities(
                np.arange(len(texts)), encoded_anchors.indices.to_numpy() + len(texts)
            ),
        )

    exploded_df = _explode_anchors(candidates)
    hot_anchors = (
        exploded_df.groupBy("anchor")
        .agg(F.sum("load").alias("load"))
        .filter(col("load") > BLOCK_SHINGLES)
    )
    centres = materialize(
        candidates.selectExpr("doc_id AS anchor", "text AS centre").join(
            hot_anchors, "anchor", "semi"
        )
    )
    min_anchors = (
        exploded_df.join(centres, "anchor", "semi")
        .groupBy("doc_id")
        .agg(F.min("anchor").alias("anchor"))
    )
    pairs = (
        candidates.select("doc_id", "copies", "text")
        .join(min_anchors, "doc_id")
        .join(centres, "anchor")
    )
    scored_pairs = with_arrow_udf_columns(
        pairs, compute_similarities, "similarity double", "text", "centre"
    )
    return scored_pairs.filter(col("similarity") >= min_similarity).selectExpr(
        "doc_id", "anchor AS ball", "copies"
    )


def _build_intra_ball_edges(balls: DataFrame) -> DataFrame:
    sizes = materialize(balls.groupBy("ball").agg(F.sum("copies").alias("documents")))
    return balls.join(sizes, "ball").selectExpr(
        "doc_id AS node", "ball AS other", "documents - copies AS links"
    )


def _tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each candidate to every tile ``(anchor, low, high)`` that includes its ``block``.

    An anchor's largest ball is hashed into inner blocks, which pair only with the outer blocks holding the rest.
    """
    exploded_df = _explode_anchors(candidates)
    ball_loads = exploded_df.groupBy("anchor", "ball").agg(F.sum("load").alias("load"))
    largest_ball = F.max(when(isnotnull("ball"), struct("load", "ball"))).alias(
        "largest"
    )
    hot_anchors = (
        ball_loads.groupBy("anchor")
        .agg(largest_ball, F.sum("load").alias("load"))
        .filter(col("load") > BLOCK_SHINGLES)
    )
    layouts = hot_anchors.selectExpr(
        "anchor",
        "largest.ball AS inner_ball",
        f"ceil(largest.load / {BLOCK_SHINGLES}) AS inner_blocks",
        f"ceil((load - coalesce(largest.load, 0)) / {BLOCK_SHINGLES}) AS outer_blocks",
    )
    with_layout = exploded_df.join(materialize(layouts), "anchor", "left").fillna(
        {"inner_blocks": 0, "outer_blocks": 1}
    )
    inner_expr, outer_expr = (
        f"pmod(xxhash64(doc_id), {count})" for count in ("inner_blocks", "outer_blocks")
    )
    with_blocks = with_layout.selectExpr(
        "*",
        f"IF(ball = inner_ball, outer_blocks + {inner_expr}, {outer_expr}) AS block",
        "outer_blocks + IF(ball = inner_ball, 0, inner_blocks) AS partners",
    )
    block_pairs = with_blocks.filter("partners > 0").selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS other"
    )
    tile_key = [
        "anchor",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    ]
    return block_pairs.selectExpr(
        *tile_key, "block", "doc_id", "ball", "copies", "anchors", "text"
    )


def _verify_tile(
    anchor: int,
    low_block: int,
    high_block: int,
    rows: pa.Table,
    shingle_size: int,
    threshold: float,
) -> pa.Table:
    """Return each matched text's id, the lowest id in its component within this tile, and its match count."""
    rows = rows.sort_by("doc_id")
    ids, blocks, copies = (
        rows[name].to_numpy() for name in ("doc_id", "block", "copies")
    )
    anchors = (
        rows["anchors"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    balls = (
        rows["ball"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    first, second = _find_owned_pairs(
        anchors,
        anchor,
        np.flatnonzero(blocks == low_block),
        np.flatnonzero(blocks == high_block),
    )
    needs_check = ((low_block != high_block) | (first < second)) & (
        (balls[first] != balls[second]) | (balls[first] < 0)
    )
    first = first[needs_check]
    second = second[needs_check]
    if len(first):
        is_similar = (
            ShingleSets.of(rows["text"].combine_chunks(), shingle_size).similarities(
                first, second
            )
            >= threshold
        )
        first = first[is_similar]
        second = second[is_similar]
    match_counts = np.bincount(first, copies[second], len(ids)) + np.bincount(
        second, copies[first], len(ids)
    )
    matched_idx = np.flatnonzero(match_counts)
    roots = _find_connected_components(len(ids), first, second)
    return pa.table(
        {
            "node": ids[matched_idx],
            "other": ids[roots[matched_idx]],
            "links": match_counts[matched_idx].astype(np.int64),
        }
    )


def _find_owned_pairs(
    anchors: np.ndarray, anchor: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the (left, right) row index pairs whose first shared bucket has this ``anchor``."""
    band = (anchors[left, None, :] == anchors[None, right, :]).argmax(axis=2)
    first, second = np.nonzero(
        (anchors[left[:, None], band] == anchor)
        & (anchors[right[None, :], band] == anchor)
    )
    return left[first], right[second]


def _find_connected_components(
    count: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Label each of ``count`` nodes with the lowest node in its component, given edges ``(first[i], second[i])``."""
    roots = np.arange(count)
    while len(unmerged_edges := np.flatnonzero(roots[first] != roots[second])):
        first = roots[first[unmerged_edges]]
        second = roots[second[unmerged_edges]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
