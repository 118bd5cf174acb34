"""Tests for frequent pairs and connected components against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from sparehouse.operators.baskets import Baskets, frequent_pairs, sku_families
from sparehouse.operators.duplicates import customer_duplicate_groups
from sparehouse.operators.graph import connected_components
from sparehouse.schemas import CUSTOMERS, SALES
from tests.support import collect_as_text, make_df


def collect_components(spark, edges):
    members = defaultdict(set)
    for row in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        members[row.component].add(row.node)
    return sorted(map(sorted, members.values()))


def add_order_columns(df):
    return df.selectExpr(
        "*",
        "DATE '2026-01-05' AS order_date",
        "'TX' AS state_code",
        "'Web' AS order_channel",
    )


def test_long_chain_and_large_star_are_one_component_each(spark):
    chain = list(range(300))
    star = list(range(1000, 3000))
    edges = [*pairwise(chain), *((1000, leaf) for leaf in star), (5000, 5000)]
    assert collect_components(spark, edges) == [chain, star]


def test_components_of_random_graph_match_brute_force(spark, cluster_like):
    rng = random.Random(3)
    edges = [tuple(rng.sample(range(150), 2)) for _ in range(80)]
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    assert collect_components(spark, edges) == sorted(map(sorted, groups))


@pytest.mark.parametrize(
    ("min_orders", "share", "block_size", "stocking_size"),
    [
        (1, 0, 3, 3),
        (3, 0, 2, 2),
        (5, 0, 6, 6),
        (5, 0, 1000, 1000),
        (5, 0, 4, 10),
        (5, 0, 4, 1000),
        (2, 45, 4, 4),
    ],
)
def test_pair_counts_are_exact_for_any_size_limits(
    spark, min_orders, share, block_size, stocking_size
):
    rng = random.Random(block_size)
    catalogue = [f"K{i:02d}" for i in range(40)]
    baskets = [
        sorted(rng.sample(catalogue, rng.choice([1, 2, 2, 3, 3, 5, 8, 8, 25])))
        for _ in range(50)
    ]
    sku_counts = Counter(sku for basket in baskets for sku in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    frequent = sorted(
        (a, b, n, sku_counts[a], sku_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_orders
    )
    expected = [pair for pair in frequent if 100 * pair[2] >= share * max(pair[3:])]

    rows = [
        (customer_id, sku)
        for customer_id, basket in enumerate(baskets)
        for sku in basket
    ]
    sales = add_order_columns(
        spark.createDataFrame(rows + rows[::7], "customer_id long, sku_id string")
    )
    actual = frequent_pairs(
        Baskets.of(sales, block_size), min_orders, stocking_size, share
    )
    assert expected
    assert sorted(map(tuple, actual.collect())) == expected


def test_frequent_pairs_avoids_pair_explosion_on_full_catalogue_orders(spark):
    # Enumerating all SKU pairs in these four orders would produce 20 billion rows.
    stocking_orders = spark.range(400_000).selectExpr(
        "id % 4 AS customer_id", "string(id DIV 4) AS sku_id"
    )
    regular_order = spark.sql("VALUES (9L, '17'), (9L, '23')")
    baskets = Baskets.of(add_order_columns(stocking_orders.union(regular_order)))
    assert collect_as_text(frequent_pairs(baskets, min_orders=5)) == ["17 23 5 5 5"]


def test_sku_families_avoids_pair_explosion_on_full_catalogue_orders(spark):
    stocking_orders = spark.range(550_000).selectExpr(
        "id % 5 AS customer_id", "string(id DIV 5) AS sku_id"
    )
    skus = spark.range(-1, 100_000).selectExpr("string(id) AS sku_id")
    families = (
        sku_families(add_order_columns(stocking_orders), skus)
        .groupBy("family_id", "family_size")
        .count()
    )
    assert sorted(collect_as_text(families)) == ["-1 1 1", "0 100000 100000"]


def test_fuzzy_name_matches_are_transitive_within_a_state(spark):
    # The company names are fictional.
    customers = make_df(
        spark,
        CUSTOMERS,
        "customer_id customer_name primary_state",
        ("C1", "Axle Works", "TX"),
        ("C2", "AXLE-WORKS 2", "TX"),
        ("C3", "Axle Wurks 2", "TX"),
        ("C4", "Axle Works", "CA"),
        ("C5", "Axle Wroks", "TX"),
        ("C6", "Hub Caps", "TX"),
        ("C7", "Hub Caps", "TX"),
    )
    sales = make_df(
        spark, SALES, "customer_id revenue", ("C1", 1), ("C3", 2), ("C4", 4)
    )
    assert collect_as_text(
        customer_duplicate_groups(customers, sales).orderBy("customer_id")
    ) == [
        *("C1 C1 3 3.00", "C2 C1 3 3.00", "C3 C1 3 3.00"),
        *("C4 C4 1 4.00", "C5 C5 1 0.00", "C6 C6 1 0.00", "C7 C7 1 0.00"),
    ]
