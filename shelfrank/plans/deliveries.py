"""Queries that ingest event deliveries and item properties."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import ingestion
from shelfrank.operators import lines
from shelfrank.operators.cleaning import TimeRange
from shelfrank.plans.shop import ShopTables
from shelfrank.sources.readers import read_event_lines

AUGUST_2015_MS = 1_438_387_200_000


def ingested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw event lines into a typed table, quarantining malformed lines."""
    return ingestion.ingest_deliveries(
        *ShopTables(spark, data_dir).job_arguments("event_lines")
    )


def line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each delivered file by validation outcome."""
    raw_lines = read_event_lines(spark, ShopTables(spark, data_dir).path("event_lines"))
    return lines.count_outcomes_by_file(lines.classify_lines(raw_lines))


def merged_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered events into the event log, skipping rows that already exist."""
    shop = ShopTables(spark, data_dir)
    return ingestion.merge_deliveries(
        *shop.job_arguments("visitor_events", "event_lines")
    )


def refreshed_interactions(
    spark: SparkSession, data_dir: str, cutoff_ms: int = AUGUST_2015_MS
) -> DataFrame:
    """Load the interactions before ``cutoff_ms``, then upsert the rest incrementally."""
    _, events_path, output_path = ShopTables(spark, data_dir).job_arguments(
        "visitor_events"
    )
    ingestion.add_interactions(
        spark, events_path, output_path, "old", TimeRange(-(2**63), cutoff_ms - 1)
    )
    ingestion.add_interactions(
        spark, events_path, output_path, "new", TimeRange(cutoff_ms, 2**63 - 1)
    )
    return ingestion.read_interactions(spark, output_path, "new")


def property_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot of each item's latest property values."""
    shop = ShopTables(spark, data_dir)
    return ingestion.update_property_snapshot(*shop.job_arguments("item_properties"))
