"""Market basket analysis: item pairs, frequent itemsets and co-purchase recommendations.

A basket of n items has n(n-1)/2 pairs, and a misused transaction id can make n huge. Operators that
output pairs generate them in tiles of bounded size. All others avoid the full pairwise expansion.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from shelfrank.operators.cleaning import distinct_pairs
from shelfrank.operators.components import connected_components
from shelfrank.operators.joins import (
    join_dimension,
    get_parallelism,
    repartition_across_cluster,
)
from shelfrank.operators.sparse_product import top_products
from shelfrank.sources.scratch import materialize

BASKET_ITEMS_SCHEMA = "transactionid bigint, itemid bigint"
PAIR_COUNTS_SCHEMA = "item_a bigint, item_b bigint, baskets bigint"

# Baskets are split into chunks of about this many items; a task pairs two chunks at a time.
CHUNK_ITEMS = 256


def filter_purchases(events: DataFrame) -> DataFrame:
    """Keep purchase events that have a transaction id."""
    return events.filter("event = 'transaction' AND transactionid IS NOT NULL")


def get_basket_items(events: DataFrame) -> DataFrame:
    """Return the distinct items purchased in each transaction."""
    return filter_purchases(events).select("transactionid", "itemid").distinct()


def _generate_item_pairs(
    left: DataFrame, right: DataFrame, group_keys: list[str], condition: str
) -> DataFrame:
    """Pair ``left`` and ``right`` items within each group, as ``item_a`` and ``item_b``.

    Both sides are hashed into chunks, and the join key includes a chunk id from each. This limits
    each key to about ``CHUNK_ITEMS`` squared pairs, regardless of group size.
    """
    tagged = left.selectExpr(*group_keys, "true AS is_first").union(
        right.selectExpr(*group_keys, "false")
    )
    chunk_counts = tagged.groupBy(group_keys).agg(
        expr(f"ceil(count_if(is_first) / {CHUNK_ITEMS}) AS chunks_a"),
        expr(f"ceil(count_if(NOT is_first) / {CHUNK_ITEMS}) AS chunks_b"),
    )
    join_keys = [*group_keys, "chunk_a", "chunk_b"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = join_dimension(
            df, chunk_counts.filter("chunks_a * chunks_b > 0"), group_keys
        )
        tiled = repartition_across_cluster(
            with_counts, *group_keys, "itemid"
        ).selectExpr(
            *df.drop("itemid").columns,
            f"itemid AS item_{side}",
            f"pmod(xxhash64(itemid), chunks_{side}) AS chunk_{side}",
            f"explode(sequence(0, chunks_{other_side} - 1)) AS chunk_{other_side}",
        )
        return tiled.repartition(get_parallelism(df.sparkSession), *join_keys).hint(
            "merge"
        )

    pairs = assign_tiles(left, "a", "b").join(assign_tiles(right, "b", "a"), join_keys)
    return pairs.filter(condition).drop("chunk_a", "chunk_b")


def _count_baskets(occurrences: DataFrame, *keys: str) -> DataFrame:
    return occurrences.groupBy(*keys).agg(count("*").alias("baskets"))


def _with_basket_total(df: DataFrame, items: DataFrame) -> DataFrame:
    return df.withColumn(
        "all_baskets", items.agg(count_distinct("transactionid")).scalar()
    )


def count_item_pairs(items: DataFrame) -> DataFrame:
    """Count the baskets containing each pair ``item_a < item_b``."""
    pairs = _generate_item_pairs(items, items, ["transactionid"], "item_a < item_b")
    return _count_baskets(pairs, "item_a", "item_b")


def count_added_pairs(added: DataFrame, items: DataFrame) -> DataFrame:
    """Count the pairs in ``items`` that involve at least one of its newly ``added`` rows."""
    affected = join_dimension(
        items, added.select("transactionid").distinct(), "transactionid", "left_semi"
    )
    flagged = added.withColumn("b_added", lit(True))
    basket_items = affected.join(flagged, ["transactionid", "itemid"], "left")
    pairs = _generate_item_pairs(
        added, basket_items, ["transactionid"], "b_added IS NULL OR item_a < item_b"
    )
    ordered = pairs.select(least("item_a", "item_b"), greatest("item_a", "item_b"))
    return _count_baskets(ordered.toDF("item_a", "item_b"), "item_a", "item_b")


def compute_association_rules(items: DataFrame) -> DataFrame:
    """Compute each item pair's basket count, confidence in both directions, and lift."""
    support = _count_baskets(items, "itemid")
    pairs = join_dimension(
        count_item_pairs(items), support.toDF("item_a", "baskets_a"), "item_a"
    )
    pairs = join_dimension(pairs, support.toDF("item_b", "baskets_b"), "item_b")
    return _with_basket_total(pairs, items).selectExpr(
        "item_a",
        "item_b",
        "baskets",
        "baskets / baskets_a AS confidence_ab",
        "baskets / baskets_b AS confidence_ba",
        "(baskets / baskets_a) / (baskets_b / all_baskets) AS lift",
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend occurrences of itemsets of size n to those of candidate itemsets of size n + 1.

    Each row represents a basket containing the sorted items in ``prefix`` and a greater ``itemid``.
    Two rows with the same basket and prefix form a larger itemset. Each itemset's largest basket is
    excluded from pair generation: any repeated itemset also occurs in a smaller basket, so only
    those candidates are checked against the largest. A single oversized basket therefore needs only
    lookups, not a pairwise expansion.
    """
    group_keys = ["transactionid", "prefix"]
    itemset_keys = ["prefix", "itemid"]
    with_sizes = join_dimension(
        occurrences, occurrences.groupBy(group_keys).count(), group_keys
    )
    largest_baskets = with_sizes.groupBy(itemset_keys).agg(
        expr("max(struct(count, transactionid)).transactionid AS largest")
    )
    remaining = materialize(
        join_dimension(occurrences, largest_baskets, itemset_keys).filter(
            "transactionid != largest"
        )
    )
    pairs = _generate_item_pairs(
        remaining,
        remaining.withColumnRenamed("largest", "other"),
        group_keys,
        "item_a < item_b",
    )
    candidates = pairs.selectExpr(
        "prefix",
        "item_a",
        "item_b",
        "explode(array_distinct(array(transactionid, largest, other))) AS transactionid",
    ).distinct()
    for item_column in ("item_a", "item_b"):
        item_occurrences = occurrences.withColumnRenamed("itemid", item_column)
        candidates = join_dimension(
            candidates, item_occurrences, [*group_keys, item_column], "left_semi"
        )
    extended = candidates.selectExpr(
        "transactionid", "array_append(prefix, item_a) AS prefix", "item_b AS itemid"
    )
    return materialize(extended)


def find_frequent_itemsets(
    items: DataFrame, max_size: int, min_baskets: int = 2
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` items, with ``itemids`` sorted ascending."""
    if min_baskets < 2 or max_size < 2:
        raise ValueError("A repeated set has at least two items and two baskets.")
    occurrences = items.withColumn("prefix", expr("CAST(array() AS array<bigint>)"))
    levels = []
    for _ in range(max_size - 1):
        extended = _extend_itemsets(occurrences)
        frequent = _count_baskets(extended, "prefix", "itemid").filter(
            f"baskets >= {min_baskets}"
        )
        levels.append(
            frequent.selectExpr("array_append(prefix, itemid) AS itemids", "baskets")
        )
        occurrences = join_dimension(
            extended, frequent, ["prefix", "itemid"], "left_semi"
        )
    return reduce(DataFrame.union, levels)


def compute_itemset_support(
    items: DataFrame, max_size: int = 4, min_baskets: int = 2
) -> DataFrame:
    """Compute each frequent itemset's size and ``support``, the share of baskets containing it."""
    return _with_basket_total(
        find_frequent_itemsets(items, max_size, min_baskets), items
    ).selectExpr(
        "itemids",
        "size(itemids) AS set_size",
        "baskets",
        "baskets / all_baskets AS support",
    )


def cluster_copurchased_items(items: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Group items into connected components of the frequent co-purchase graph."""
    pairs = find_frequent_itemsets(items, 2, min_baskets)
    endpoints = pairs.select(explode("itemids").alias("itemid"))
    degrees = endpoints.groupBy("itemid").agg(count("*").alias("links"))
    components = connected_components(pairs.selectExpr("itemids[0]", "itemids[1]"))
    components = components.toDF("itemid", "group_id")
    sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_dimension(components, sizes, "group_id").join(
        degrees.hint("merge"), "itemid"
    )


def recommend_from_baskets(events: DataFrame, visitors: DataFrame, k: int) -> DataFrame:
    """Rank items by basket co-occurrence with each visitor's seed items (carted or purchased).

    Each seed item maps to its co-purchased items, with counts summed over its baskets. A basket far
    larger than the seed item's visitor count is not expanded into pairs. It stays a single posting
    list, weighted by the number of the visitor's seed items it contains, which gives the same score.
    """
    items = materialize(get_basket_items(events))
    seed_events = events.filter("event IN ('addtocart', 'transaction')")
    seeds = materialize(
        distinct_pairs(join_dimension(seed_events, visitors, "visitorid", "left_semi"))
    )
    visitor_counts = seeds.groupBy("itemid").agg(count("*").alias("choosers"))
    basket_sizes = items.groupBy("transactionid").agg(count("*").alias("size"))
    occurrences = join_dimension(
        join_dimension(items, visitor_counts, "itemid"), basket_sizes, "transactionid"
    )
    is_large = col("size") > CHUNK_ITEMS * col("choosers")
    small_basket_seeds, large_basket_seeds = (
        occurrences.filter(condition).select(items.columns)
        for condition in (~is_large, is_large)
    )

    pairs = _generate_item_pairs(
        materialize(small_basket_seeds), items, ["transactionid"], "item_a != item_b"
    )
    postings = _count_baskets(pairs, "item_a", "item_b").selectExpr(
        "'item ' || item_a AS key", "item_b", "baskets"
    )
    queries = seeds.selectExpr("visitorid", "'item ' || itemid AS key", "1 AS weight")
    if not large_basket_seeds.isEmpty():
        large_baskets = join_dimension(
            items,
            large_basket_seeds.drop("itemid").distinct(),
            "transactionid",
            "left_semi",
        )
        overlaps = (
            join_dimension(seeds, large_basket_seeds, "itemid")
            .groupBy("visitorid", "transactionid")
            .count()
        )
        basket_key = "'basket ' || transactionid"
        postings = postings.union(large_baskets.selectExpr(basket_key, "itemid", "1"))
        queries = materialize(
            queries.union(overlaps.selectExpr("visitorid", basket_key, "count"))
        )
    return top_products(queries, materialize(postings), seeds, k).selectExpr(
        "query AS visitorid", "rank", "candidate AS itemid", "bigint(score) AS score"
    )
