"""Streaming jobs that track item categories and enrich events with them."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.inputs import load_category_rows
from shelfrank.operators import categories
from shelfrank.operators.cleaning import (
    EVENT_COLUMNS,
    WITHHELD_RANGE,
    TimeRange,
    clean_events,
)
from shelfrank.operators.joins import join_dimension
from shelfrank.sources.folder import Folder
from shelfrank.sources.readers import EVENTS_SCHEMA, ITEM_PROPERTIES_SCHEMA
from shelfrank.sources.scratch import materialize
from shelfrank.sources.table import Table
from shelfrank.streaming.events import CLEAN_EVENTS_SCHEMA
from shelfrank.streaming.runner import Pace, read_parquet_stream, run_foreach_batch


def follow_categorised_events(
    spark: SparkSession,
    events: str,
    properties: str,
    output: str,
    pace: Pace = Pace(),
    excluded: TimeRange | None = WITHHELD_RANGE,
) -> DataFrame:
    """Enrich incoming events with their item's category as of the event time.

    Maintains the ``events`` table. The property log is read once, when the job starts.
    """
    folder = Folder(spark, output)
    table = Table(folder / "events", f"{CLEAN_EVENTS_SCHEMA}, category string")
    category_history_df = materialize(load_category_rows(spark, properties))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_categories_df = join_dimension(
            category_history_df,
            batch_df.select("itemid").distinct(),
            "itemid",
            "left_semi",
        )
        table.commit_once(
            label, lambda: categories.categorise_asof(batch_df, batch_categories_df)
        )

    stream_df = clean_events(
        read_parquet_stream(spark, events, EVENTS_SCHEMA, pace), excluded
    ).select(EVENT_COLUMNS)
    settings = {"source": events, "properties": properties, "excluded": excluded}
    run_foreach_batch(
        stream_df, folder, pace, process_batch, job="categorised events", **settings
    )
    return table.read()


def follow_categories(
    spark: SparkSession, properties: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Track each item's current category from changes that arrive out of order.

    Maintains the ``categories`` table, keeping the latest record by event time, not arrival time.
    """
    folder = Folder(spark, output)
    schema = "itemid bigint, category string, category_ms bigint, first_ms bigint"
    table = Table(folder / "categories", schema, categories.merge_latest)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.commit_once(label, lambda: categories.get_latest_records(batch_df))

    stream_df = categories.category_rows(
        read_parquet_stream(spark, properties, ITEM_PROPERTIES_SCHEMA, pace)
    )
    run_foreach_batch(
        stream_df, folder, pace, process_batch, job="categories", source=properties
    )
    return table.read()
