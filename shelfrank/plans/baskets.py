"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import baskets
from shelfrank.operators.cleaning import clean_events
from shelfrank.operators.lists import LIST_LENGTH
from shelfrank.plans.shop import ShopTables
from shelfrank.sources.scratch import materialize


def _load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        baskets.get_basket_items(clean_events(ShopTables(spark, data_dir).raw_events))
    )


def item_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket count, confidence and lift of each co-purchased item pair."""
    return baskets.compute_association_rules(_load_basket_items(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four items that appear in at least two baskets."""
    return baskets.compute_itemset_support(_load_basket_items(spark, data_dir))


def item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components linked by repeated co-purchases."""
    return baskets.cluster_copurchased_items(_load_basket_items(spark, data_dir))


def basket_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items co-purchased with those each target visitor added to their cart or bought."""
    shop = ShopTables(spark, data_dir)
    return baskets.recommend_from_baskets(
        clean_events(shop.raw_events), shop.targets, LIST_LENGTH
    )
