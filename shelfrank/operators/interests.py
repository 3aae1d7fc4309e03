"""Visitor behaviour by category and the content-based recommendations derived from it."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    expr,
    struct,
    xxhash64,
)

from shelfrank.functions.numeric import stable_sum
from shelfrank.operators.categories import UNKNOWN_CATEGORY, with_category_or_unknown
from shelfrank.operators.cleaning import distinct_pairs
from shelfrank.operators.joins import join_dimension, get_parallelism
from shelfrank.operators.popularity import item_popularity
from shelfrank.operators.sparse_product import top_products
from shelfrank.sources.scratch import materialize

# Approximate upper bound on the votes counted by one task.
VOTES_PER_TASK = 1_000_000


def compute_category_affinity(scored_events: DataFrame) -> DataFrame:
    """Aggregate scored events by visitor and category, with each category's score ``share``."""
    affinity = materialize(
        scored_events.groupBy("visitorid", "category").agg(
            count("*").alias("events"),
            count_distinct("itemid").alias("items"),
            stable_sum("score").alias("score"),
        )
    )
    totals = affinity.groupBy("visitorid").agg(stable_sum("score").alias("total"))
    with_totals = join_dimension(affinity, totals, "visitorid")
    return with_totals.selectExpr(*affinity.columns, "score / total AS share")


def compute_conversion_funnel(
    events: DataFrame, item_categories: DataFrame
) -> DataFrame:
    """Count the visitor-item pairs per category that were viewed, then carted, then purchased."""
    pair_keys = ["visitorid", "itemid"]
    viewed = (
        events.filter("event IN ('view', 'transaction')")
        .groupBy(pair_keys)
        .agg(
            expr("min(ts_ms) FILTER (WHERE event = 'view') AS first_view"),
            expr("max(ts_ms) FILTER (WHERE event = 'transaction') AS last_purchase"),
        )
        .filter("first_view IS NOT NULL")
    )
    cart_events = events.filter("event = 'addtocart'").select(*pair_keys, "ts_ms")
    carted = (
        join_dimension(cart_events, viewed, pair_keys, condition="ts_ms >= first_view")
        .groupBy(pair_keys)
        .agg(expr("bool_or(ts_ms <= last_purchase) AS bought"))
    )
    steps = viewed.selectExpr(
        "itemid", "1 AS viewed", "0 AS carted", "0 AS bought"
    ).union(carted.selectExpr("itemid", "0", "1", "IF(bought, 1, 0)"))
    totals = [F.sum(step).alias(step) for step in ("viewed", "carted", "bought")]
    by_item = with_category_or_unknown(
        steps.groupBy("itemid").agg(*totals), item_categories
    )
    return (
        by_item.groupBy("category")
        .agg(*totals)
        .selectExpr(
            "*",
            "carted / viewed AS cart_rate",
            "try_divide(bought, carted) AS buy_rate",
        )
    )


def _count_votes(voters: DataFrame, ballots: DataFrame, tasks: int) -> DataFrame:
    """Count ``votes`` per item and category, salting high-volume visitors across tasks."""
    salt = expr(
        f"pmod(xxhash64(itemid), ceil(10 * lacking * width / {VOTES_PER_TASK})) AS part"
    )
    items = collect_list(struct("itemid", "widest")).alias("items")
    category_lists = ballots.groupBy("visitorid").agg(
        collect_list("category").alias("categories")
    )
    return (
        join_dimension(
            voters.groupBy("visitorid", salt).agg(items), category_lists, "visitorid"
        )
        .repartition(tasks, xxhash64("visitorid", "part"))
        .selectExpr("inline(items)", "categories")
        .selectExpr("itemid", "widest", "explode(categories) AS category")
        .groupBy("itemid", "widest", "category")
        .agg(count("*").alias("votes"))
    )


def infer_categories(events: DataFrame, item_categories: DataFrame) -> DataFrame:
    """Infer a category for each uncategorised item by plurality vote among its visitors.

    Each visitor votes once for every category they interacted with; ties go to the greatest
    category value.

    A crawler would generate a vote for most item-category pairs. To avoid this, each item's visitor
    with the most categories (``widest``) is only looked up for categories that others voted for.
    That visitor's remaining categories have one vote each, so only their greatest category can win.
    """
    pairs = materialize(
        join_dimension(distinct_pairs(events), item_categories, "itemid", "left")
    )
    category_counts = materialize(pairs.groupBy("visitorid", "category").count())
    visitor_categories = category_counts.filter("category IS NOT NULL").drop("count")
    visitor_stats = category_counts.groupBy("visitorid").agg(
        expr("count(category) AS width"),
        expr("max(category) AS greatest"),
        expr("sum(count) FILTER (WHERE category IS NULL) AS lacking"),
    )
    uncategorised_pairs = materialize(
        join_dimension(pairs.filter("category IS NULL"), visitor_stats, "visitorid")
    )
    item_stats = materialize(
        uncategorised_pairs.groupBy("itemid")
        .agg(
            expr("max(struct(width, visitorid, greatest)) AS top"),
            expr("count_if(width > 0) AS voters"),
            expr("sum(width) - max(width) AS load"),
        )
        .selectExpr(
            "itemid", "top.visitorid AS widest", "top.greatest", "voters", "load"
        )
    )
    total_votes = item_stats.selectExpr("zeroifnull(sum(load))").first()[0]
    tasks = max(
        get_parallelism(events.sparkSession), math.ceil(total_votes / VOTES_PER_TASK)
    )
    voters = join_dimension(
        uncategorised_pairs, item_stats.select("itemid", "widest"), "itemid"
    )
    vote_counts = _count_votes(
        voters.filter("width > 0 AND visitorid != widest"), visitor_categories, tasks
    )
    top_visitor_votes = visitor_categories.selectExpr(
        "visitorid AS widest", "category", "1 AS own"
    )
    top_categories = (
        join_dimension(vote_counts, top_visitor_votes, ["widest", "category"], "left")
        .groupBy("itemid")
        .agg(expr("max(struct(votes + zeroifnull(own) AS votes, category)) AS named"))
    )
    single_vote_fallback = (
        "IF(voters > 0, struct(1L AS votes, greatest AS category), NULL)"
    )
    return (
        item_stats.join(top_categories.hint("merge"), "itemid", "left")
        .withColumn("best", expr(f"greatest(named, {single_vote_fallback})"))
        .selectExpr(
            "itemid",
            f"coalesce(best.category, '{UNKNOWN_CATEGORY}') AS category",
            "zeroifnull(best.votes) AS votes",
            "voters",
        )
    )


def recommend_from_categories(
    events: DataFrame, item_categories: DataFrame, visitors: DataFrame, k: int
) -> DataFrame:
    """Rank unseen items by popularity multiplied by the visitor's event count in that category."""
    pairs = events.groupBy("visitorid", "itemid").agg(count("*").alias("events"))
    catalogue = materialize(item_popularity(pairs).join(item_categories, "itemid"))
    seen = materialize(
        join_dimension(
            join_dimension(pairs, visitors, "visitorid", "left_semi"),
            catalogue,
            "itemid",
        )
    )
    top_items = top_products(
        seen.groupBy("visitorid", "category").sum("events"),
        catalogue.select("category", "itemid", "popularity"),
        seen.select("visitorid", "itemid"),
        k,
        disjoint=True,
    ).toDF("visitorid", "rank", "itemid", "score")
    return join_dimension(top_items, catalogue, "itemid").selectExpr(
        "visitorid", "rank", "itemid", "category", "bigint(score) AS score"
    )
