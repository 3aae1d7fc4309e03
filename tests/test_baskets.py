"""Test frequent itemsets and connected components on large baskets and long chains."""

import random

import pytest

from shelfrank.operators import baskets
from shelfrank.operators.components import connected_components
from tests.comparison import make_df, collect_sorted


def test_large_basket_counts_towards_support_without_enumerating_pairs(spark):
    # Enumerating this basket's 5 billion pairs would be infeasible in a test.
    large_basket_df = spark.range(100_000).selectExpr(
        "0L AS transactionid", "id AS itemid"
    )
    singletons_df = spark.range(100_000).selectExpr("id + 10", "id")
    small_baskets_df = make_df(
        spark, [(1, 5), (1, 6), (1, 7), (2, 6), (2, 7)], baskets.BASKET_ITEMS_SCHEMA
    )
    assert collect_sorted(
        baskets.find_frequent_itemsets(
            large_basket_df.union(singletons_df).union(small_baskets_df), max_size=3
        )
    ) == [
        ([5, 6], 2),
        ([5, 6, 7], 2),
        ([5, 7], 2),
        ([6, 7], 3),
    ]


def test_excludes_itemsets_below_min_support(spark):
    items_by_basket = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 2, 4], 4: [3, 4]}
    rows = [
        (basket, item) for basket, items in items_by_basket.items() for item in items
    ]
    itemsets_df = baskets.find_frequent_itemsets(
        make_df(spark, rows, baskets.BASKET_ITEMS_SCHEMA), 3, min_baskets=3
    )
    assert collect_sorted(itemsets_df) == [([1, 2], 3)]


def test_rejects_min_support_below_two(spark):
    with pytest.raises(ValueError, match="two baskets"):
        baskets.find_frequent_itemsets(
            make_df(spark, [], baskets.BASKET_ITEMS_SCHEMA), 2, min_baskets=1
        )


def test_long_chains_and_hubs_are_connected_across_tasks(spark, configure, monkeypatch):
    monkeypatch.setattr("shelfrank.operators.components.TASK_EDGES", 64)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    chain = random.Random(0).sample(range(400), 400)
    hub_edges = [(2**60, spoke) for spoke in range(1000, 1100)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (-7, -9), (-9, -7), (5000, 5000)]
    expected = [(-9, -9), (-7, -9), *((node, 0) for node in range(400))]
    expected += [(node, 1000) for node in [*range(1000, 1100), 2**60]]
    assert (
        collect_sorted(
            connected_components(make_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )
