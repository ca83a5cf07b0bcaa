from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, odd_rows, generate_text
from tests.support import to_multiset
from tierline.llm import jaccard_join
from tierline.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tierline.llm.minhash import LshBanding, ShingleSets


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def make_near_duplicate_texts() -> list[tuple[int, str | None]]:
    """Return exact duplicates, variants near the threshold, a long transitive chain and texts sharing a passage."""
    rng = random.Random(3)
    base_words = generate_text(1, 150).split()
    variants = [
        " ".join(f"x{n}" if rng.random() < 0.012 else word for word in base_words)
        for n in range(90)
    ]
    chain = [make_numbered_words(step * 8, 100) for step in range(20)]
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {generate_text(100 + n, 25)}" for n in range(25)
    ]
    at_threshold = [make_numbered_words(5000, count) for count in (104, 84, 67)]
    short_texts = ["two words", "Two\n WORDS", "two other words", None, None, "", " "]
    texts = [
        *[generate_text(3, 40)] * 60,
        *variants,
        *chain,
        *shared_prefix_texts,
        *at_threshold,
        *short_texts,
        *variants[:5],
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def brute_force_clusters(rows: list[tuple[int, str | None]]) -> Counter:
    words_by_id = {doc_id: (text or "").lower().split() for doc_id, text in rows}
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_id.items()
        if words
    }
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    clusters = {doc_id: {doc_id} for doc_id in words_by_id}
    for a, b in links:
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    degrees = Counter(doc_id for link in links for doc_id in link)
    return Counter(
        (doc_id, min(members), degrees[doc_id]) for doc_id, members in clusters.items()
    )


@pytest.mark.parametrize("block_texts", [512, 16], ids=["whole", "tiled"])
def test_clusters_and_link_counts_match_brute_force(spark, block_texts):
    rows = make_near_duplicate_texts()
    clusters_df = cluster_near_duplicates(
        documents(spark, rows, "links", "variant").repartition(4),
        block_texts=block_texts,
    )
    assert to_multiset(
        clusters_df, "doc_id", "class_id", "links"
    ) == brute_force_clusters(rows)


def test_clusters_match_brute_force_without_link_counts(spark):
    rows = make_near_duplicate_texts()
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), count_links=False, block_texts=16
    )
    assert to_multiset(clusters_df, "doc_id", "class_id") == Counter(
        row[:2] for row in brute_force_clusters(rows)
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    original_tiles = jaccard_join._tiles
    captured_tiles = []
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda df: captured_tiles.append(original_tiles(df)) or captured_tiles[0],
    )
    rows = [
        (doc_id, f"{generate_text(1, 300)} visitor{doc_id}") for doc_id in range(3000)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows), block_texts=16)
    assert to_multiset(clusters_df, "class_id", "links") == {(0, 2999): 3000}
    assert captured_tiles[0].count() < len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = odd_rows()
    near_duplicate = (5000, f"{dict(rows)[1 << 60]} and a little more")
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, [*rows, near_duplicate, (5001, None)], "class_id", "row", "place"
        )
    )
    expected = {*rows, near_duplicate, (5001, None)} - {(1 << 60, dict(rows)[1 << 60])}
    assert to_multiset(deduplicated_df) == Counter(
        (*row, "other", "other", "other") for row in expected
    )


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99), (1.0, 0.5)]
)
def test_banding_uses_minimum_bands_for_target_recall(threshold, recall):
    banding = LshBanding.for_recall(threshold, recall)
    assert banding.bands * banding.rows <= 192
    assert (
        LshBanding(banding.bands - 1, banding.rows).recall(threshold)
        < recall
        <= banding.recall(threshold)
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.01, 0.9999)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        make_numbered_words(pair * 200, count)
        for pair in range(1000)
        for count in (104, 84)
    ]
    buckets = LshBanding(31, 6).buckets(ShingleSets.of(pa.array(texts), 5))
    collisions = buckets[::2] == buckets[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.01)
    assert np.mean(collisions[:, :4].any(axis=1)) == pytest.approx(
        LshBanding(4, 6).recall(0.8), abs=0.04
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
