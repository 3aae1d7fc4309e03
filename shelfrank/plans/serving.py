"""Queries over published recommendation lists and lookup requests."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import serving
from shelfrank.operators import lists
from shelfrank.plans.shop import ShopTables
from shelfrank.sources.readers import read_lookup_requests


def lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each lookup request: the visitor's published list, or a 404."""
    shop = ShopTables(spark, data_dir)
    return serving.answer_lookups(
        *shop.job_arguments("served_lists", "lookup_requests")
    )


def missed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested IDs that return a 404, flagging known visitors."""
    shop = ShopTables(spark, data_dir)
    requests = read_lookup_requests(spark, shop.path("lookup_requests"))
    return lists.summarize_missed_requests(requests, shop.list_lines, shop.raw_events)


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommended-item events and purchases in the 30 minutes after each successful lookup."""
    tables = ["served_lists", "lookup_requests", "visitor_events"]
    return serving.attribute_lookups(
        *ShopTables(spark, data_dir).job_arguments(*tables)
    )


def list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the published wide-format lists into (visitor, rank, item) rows."""
    return serving.load_lists(
        *ShopTables(spark, data_dir).job_arguments("served_lists")
    )


def list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each target visitor has one complete published list of distinct, known items."""
    shop = ShopTables(spark, data_dir)
    return lists.audit_lists(shop.list_lines, shop.target_rows, shop.items)


def item_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each item is recommended with how many visitors interact with it."""
    shop = ShopTables(spark, data_dir)
    return lists.compute_item_exposure(
        lists.build_served_lists(shop.list_lines), shop.events
    )


def rolled_out_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored model's lists for the target visitors, leaving other lists unchanged."""
    shop = ShopTables(spark, data_dir)
    _, lists_path, targets_path, output_path = shop.job_arguments(
        "served_lists", "target_visitors"
    )
    return serving.roll_out_lists(
        spark, lists_path, targets_path, data_dir, output_path, release="stored-model"
    )


def wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored model's lists for the target visitors as wide CSV and read them back."""
    _, targets_path, output_path = ShopTables(spark, data_dir).job_arguments(
        "target_visitors"
    )
    return serving.export_lists(spark, targets_path, data_dir, output_path)
