"""Queries that run the streaming jobs over all available data in the shop's tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.shop import ShopTables
from shelfrank.streaming import categories, events, refresh, reranking, traffic


def delivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines into a validated, cleaned and deduplicated event table."""
    return events.follow_deliveries(
        *ShopTables(spark, data_dir).job_arguments("event_lines")
    )


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event stream into daily counts and weights per event type."""
    return events.follow_daily_counts(
        *ShopTables(spark, data_dir).job_arguments("visitor_events")
    )


def running_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event stream into the recency-weighted feedback matrix."""
    return events.follow_feedback(
        *ShopTables(spark, data_dir).job_arguments("visitor_events")
    )


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-purchased item pairs in the event stream."""
    return events.follow_baskets(
        *ShopTables(spark, data_dir).job_arguments("visitor_events")
    )


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the event stream with each item's category as of the event time."""
    job_args = ShopTables(spark, data_dir).job_arguments(
        "visitor_events", "item_properties"
    )
    return categories.follow_categorised_events(*job_args)


def current_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each item's latest category from the property change stream."""
    return categories.follow_categories(
        *ShopTables(spark, data_dir).job_arguments("item_properties")
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lookup request stream into hourly hit and miss counts."""
    job_args = ShopTables(spark, data_dir).job_arguments(
        "lookup_requests", "served_lists"
    )
    return traffic.follow_lookups(*job_args)


def refreshed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ranking model from the event stream and republish affected targets' lists."""
    job_args = ShopTables(spark, data_dir).job_arguments(
        "visitor_events", "target_visitors"
    )
    return refresh.follow_model(*job_args)


def reranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw event lines and rerank each published list using its visitor's interactions."""
    job_args = ShopTables(spark, data_dir).job_arguments(
        "event_lines", "served_lists", "item_factors"
    )
    return reranking.follow_lists(*job_args)
