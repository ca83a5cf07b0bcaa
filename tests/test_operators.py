"""Test skew-resistant operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import to_multiset, create_df, setting
from tierline.operators.graphs import find_ancestors, connected_components, find_roots
from tierline.operators.history import as_of_join
from tierline.operators.intervals import with_overlap_count
from tierline.operators.sequences import pair_consecutive_rows
from tierline.operators.skew import fits_broadcast, join_dimension, with_group_totals
from tierline.streaming.matching import PROMPT_PAYMENTS_SUMMARY, match_events


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture
def fixed_shuffles(spark):
    """Disable broadcast joins and AQE partition coalescing so that partition skew can be measured."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield


def get_max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join(spark, chance, either_join, how):
    facts_df = create_df(
        spark,
        "key int, n int",
        [(chance.choice([1, 1, None, n]), n % 5) for n in range(60)],
    )
    dimension_df = create_df(
        spark,
        "key bigint, label string",
        [(1, "hot"), (7, "cold"), (None, "never"), (2**40, "far")],
    )
    assert to_multiset(
        join_dimension(facts_df, dimension_df, ["key"], how)
    ) == to_multiset(facts_df.join(dimension_df, "key", how))


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_join_dimension_distributes_hot_key(spark, fixed_shuffles, hot_key):
    facts_df = spark.range(0, 24_000, numPartitions=32).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )
    assert (
        get_max_partition_fraction(
            join_dimension(
                facts_df, spark.range(-1, 99).selectExpr("id AS key", "id"), ["key"]
            )
        )
        < 0.35
    )


def test_join_dimension_distributes_hot_key_from_single_input_partition(
    spark, fixed_shuffles
):
    facts_df = spark.range(0, 24_000, numPartitions=1).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key", "id AS n"
    )
    assert (
        get_max_partition_fraction(
            join_dimension(
                facts_df, spark.range(-1, 99).selectExpr("id AS key", "id"), ["key"]
            )
        )
        < 0.35
    )


def test_salted_join_preserves_column_pruning(spark, lake, fixed_shuffles, capsys):
    facts = lake.table("silver", "facts").append(
        spark.range(9).selectExpr("id AS key", "id AS n", "'x' AS text")
    )
    join_dimension(
        facts.read(), spark.range(3).toDF("key"), ["key"], "left_semi"
    ).select("key").explain("formatted")
    assert "ReadSchema: struct<key:bigint,n:bigint>" in capsys.readouterr().out


def test_group_totals_distribute_hot_key(spark, fixed_shuffles):
    df = spark.range(24_000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS key")
    totals_df = with_group_totals(
        df, ["key"], {"size": (F.sum, lit(1))}, spread_by="id"
    )
    assert to_multiset(totals_df, "size") == Counter({(12_000,): 12_000, (1,): 12_000})
    assert get_max_partition_fraction(totals_df) < 0.35


def test_string_length_counts_toward_broadcast_threshold(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1kb"):
        assert fits_broadcast(create_df(spark, "text string", [("short",), (None,)]))
        assert not fits_broadcast(create_df(spark, "text string", [("long" * 300,)]))
        assert not fits_broadcast(
            create_df(spark, "texts array<string>", [(["long" * 300],)])
        )


def test_as_of_join_never_matches_future_rows(spark, either_join):
    extracts_df = create_df(
        spark, "key int, taken int, price int", [(1, 10, 5), (1, 20, None), (2, 15, 7)]
    )
    facts_df = create_df(
        spark,
        "key int, at int",
        [(1, 9), (1, 10), (1, 19), (1, 20), (2, 99), (1, None), (None, 20)],
    )
    joined_df = as_of_join(facts_df, extracts_df, ["key"], col("at"), "taken")
    expected_matches = [
        (1, 10, 10, 5),
        (1, 19, 10, 5),
        (1, 20, 20, None),
        (2, 99, 15, 7),
    ]
    assert to_multiset(joined_df.filter("taken IS NOT NULL")) == Counter(
        expected_matches
    )
    assert joined_df.count() == 7


def test_consecutive_pairs_span_chunk_boundaries(spark, chance):
    rows = [
        (chance.choice([0, 0, chance.randrange(20)]), n**3) for n in range(-100, 200)
    ]
    sorted_rows = sorted(rows)
    expected = Counter(
        (a[0], a[1], b[1]) for a, b in zip(sorted_rows, sorted_rows[1:]) if a[0] == b[0]
    )
    pairs_df = pair_consecutive_rows(
        create_df(spark, "key int, at bigint", rows + rows[::3]), "key", "at"
    )
    assert to_multiset(pairs_df, "key", "earlier.at", "later.at") == expected


def test_overlap_counts_match_pairwise_comparison(spark, chance, either_join):
    start_dates = [
        date(2024, 2, 20) + timedelta(chance.randrange(30)) for _ in range(120)
    ]
    rows = [
        (n, chance.choice([0, 0, n % 30]), day, day + timedelta(chance.randint(1, 6)))
        for n, day in enumerate(start_dates)
    ]
    expected = Counter(
        (a[0], sum(a[1] == b[1] and a[2] < b[3] and b[2] < a[3] for b in rows) - 1)
        for a in rows
    )
    counts_df = with_overlap_count(
        create_df(spark, "n int, key int, start date, end date", rows),
        "key",
        "start",
        "end",
    )
    assert to_multiset(counts_df, "n", "overlap_count") == expected


def test_prompt_payments_summary_matches_pairwise_comparison(spark, chance):
    def generate_timestamp() -> int:
        return chance.randrange(-6, 7) * 28_800 + chance.choice([-1, 0, 0, 1])

    bookings = [(chance.randrange(4), generate_timestamp()) for _ in range(150)]
    payments = [
        (
            chance.randrange(3),
            chance.randrange(25),
            generate_timestamp() + chance.choice([0.0, 0.0, 0.5]),
        )
        for _ in range(120)
    ]
    expected = Counter()
    for key, created_at in set(bookings):
        matches = [
            (payment_id, paid_at)
            for booking_id, payment_id, paid_at in payments
            if booking_id == key and created_at <= paid_at <= created_at + 86_400
        ]
        expected[
            key,
            created_at,
            len(dict(matches)),
            min((paid_at - created_at for _, paid_at in matches), default=None),
        ] += 1
    payments_df = create_df(
        spark, "booking_id bigint, payment_id bigint, payment_time double", payments
    )
    events_df = match_events(
        create_df(spark, "booking_id bigint, created_at bigint", bookings),
        payments_df.selectExpr("*", "'completed' AS status", "1D AS amount"),
    )
    assert (
        to_multiset(PROMPT_PAYMENTS_SUMMARY.compute(events_df).drop("booking_day"))
        == expected
    )


def test_connected_components_on_chain_ring_and_star_graphs(spark, chance):
    nodes = chance.sample(range(-500, 500), 700)
    chain = nodes[:400]
    ring = nodes[400:500]
    star = nodes[500:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *[(star[0], node) for node in star],
    ]
    expected = Counter(
        (node, min(group))
        for group in (chain, ring, star)
        for node in group
        if node != min(group)
    )
    assert (
        to_multiset(
            connected_components(create_df(spark, "node bigint, other bigint", edges))
        )
        == expected
    )


def generate_cyclic_hierarchy(rng: random.Random) -> dict[int, int | None]:
    """Return a node-to-parent map with a long chain, cycles of several lengths with descendants, and missing parents."""
    parents = {n: n - 1 for n in range(70)} | {
        100: 100,
        101: 102,
        102: 101,
        103: 104,
        104: 105,
        105: 103,
        106: None,
    }
    return parents | {n: rng.randrange(100, n) for n in range(107, 140)}


def get_ancestor_path(parents: dict[int, int | None], node: int) -> list[int]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_find_roots_matches_naive_traversal(spark, chance, either_join):
    parents = generate_cyclic_hierarchy(chance)
    expected = Counter()
    for node in parents:
        path = get_ancestor_path(parents, node)
        expected[
            (
                (node, None, None)
                if parents[path[-1]] in parents
                else (node, path[-1], len(path) - 1)
            )
        ] += 1
    assert (
        to_multiset(
            find_roots(
                create_df(spark, "node bigint, parent bigint", list(parents.items()))
            )
        )
        == expected
    )


def test_find_ancestors_matches_naive_traversal(spark, chance):
    parents = generate_cyclic_hierarchy(chance)
    expected = Counter(
        (node, ancestor)
        for node in parents
        for ancestor in get_ancestor_path(parents, node)
    )
    assert (
        to_multiset(
            find_ancestors(
                create_df(spark, "node bigint, parent bigint", list(parents.items()))
            )
        )
        == expected
    )
