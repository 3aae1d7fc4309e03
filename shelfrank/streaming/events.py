"""Streaming jobs over events: ingestion, daily counts, feedback and co-purchase counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfrank.functions.numeric import DAY_MS, floor_to
from shelfrank.jobs.ingestion import open_interactions_table
from shelfrank.operators import baskets, lines, weighting
from shelfrank.operators.cleaning import (
    EVENT_COLUMNS,
    WITHHELD_RANGE,
    TimeRange,
    clean_events,
)
from shelfrank.operators.increments import filter_to_delivery_range, find_new_rows
from shelfrank.operators.joins import join_dimension
from shelfrank.sources.folder import Folder
from shelfrank.sources.readers import EVENTS_SCHEMA, with_line_numbers
from shelfrank.sources.table import Table, merge_sum
from shelfrank.streaming.runner import (
    Pace,
    read_parquet_stream,
    read_line_stream,
    run_foreach_batch,
)

CLEAN_EVENTS_SCHEMA = "ts_ms bigint, visitorid bigint, event string, itemid bigint"


def follow_deliveries(
    spark: SparkSession,
    deliveries: str,
    output: str,
    pace: Pace = Pace(),
    excluded: TimeRange | None = WITHHELD_RANGE,
) -> DataFrame:
    """Ingest incoming CSV files, or tables of their lines, as clean, deduplicated events.

    Maintains the ``events`` and ``quarantine`` tables.
    """
    folder = Folder(spark, output)
    events_table = Table(folder / "events", CLEAN_EVENTS_SCHEMA)
    quarantine_table = Table(folder / "quarantine", lines.REJECTED_LINES_SCHEMA)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        classified_df = lines.classify_lines(with_line_numbers(batch_df))
        cleaned_df = clean_events(
            lines.parse_valid_events(classified_df), excluded
        ).select(EVENT_COLUMNS)
        quarantine_table.commit_once(
            label, lambda: lines.get_rejected_lines(classified_df)
        )
        events_table.commit_once(
            label, lambda: find_new_rows(cleaned_df, events_table.read())
        )

    stream_df = read_line_stream(spark, deliveries, pace)
    run_foreach_batch(
        stream_df,
        folder,
        pace,
        process_batch,
        job="deliveries",
        source=deliveries,
        excluded=excluded,
    )
    return events_table.read()


def follow_daily_counts(
    spark: SparkSession,
    events: str,
    output: str,
    pace: Pace = Pace(),
    excluded: TimeRange | None = WITHHELD_RANGE,
) -> DataFrame:
    """Count events by UTC day and type, and return the counts with each day's weights.

    Maintains the ``counts`` table. Late events update the day on which they occurred.
    """
    folder = Folder(spark, output)
    schema = "day_ms bigint, event string, events bigint"
    table = Table(folder / "counts", schema, merge_sum("day_ms", "event"))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        daily_groups = batch_df.groupBy(
            floor_to("ts_ms", DAY_MS).alias("day_ms"), "event"
        )
        table.commit_once(label, lambda: daily_groups.agg(count("*").alias("events")))

    stream_df = clean_events(
        read_parquet_stream(spark, events, EVENTS_SCHEMA, pace), excluded
    ).select("ts_ms", "event")
    run_foreach_batch(
        stream_df,
        folder,
        pace,
        process_batch,
        job="daily counts",
        source=events,
        excluded=excluded,
    )
    counts_df = table.read()
    totals_df = counts_df.groupBy("day_ms").agg(F.sum("events").alias("total"))
    return join_dimension(counts_df, totals_df, "day_ms").selectExpr(
        *counts_df.columns, "total / events AS weight"
    )


def follow_feedback(
    spark: SparkSession,
    events: str,
    output: str,
    pace: Pace = Pace(),
    excluded: TimeRange | None = WITHHELD_RANGE,
) -> DataFrame:
    """Update the recency-weighted feedback matrix as events arrive.

    Maintains the ``tallies`` table. Weights and the earliest timestamp change with every batch, so
    they are applied at read time; a batch writes only the visitor-item pairs it affects.
    """
    folder = Folder(spark, output)
    table = open_interactions_table(spark, output)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.commit_once(label, lambda: weighting.aggregate_pair_stats(batch_df))

    stream_df = clean_events(
        read_parquet_stream(spark, events, EVENTS_SCHEMA, pace), excluded
    ).select(EVENT_COLUMNS)
    run_foreach_batch(
        stream_df,
        folder,
        pace,
        process_batch,
        job="running feedback",
        source=events,
        excluded=excluded,
    )
    scored_df = weighting.score_pair_stats(table.read())
    return scored_df.selectExpr(
        "visitorid", "itemid", "events", "recency_score AS score"
    )


def follow_baskets(
    spark: SparkSession,
    events: str,
    output: str,
    pace: Pace = Pace(),
    excluded: TimeRange | None = WITHHELD_RANGE,
) -> DataFrame:
    """Update co-purchase counts incrementally, even when a transaction spans several batches.

    Maintains the ``basket_items`` and ``pairs`` tables. A batch adds only the pairs that involve
    an item new to its basket.
    """
    folder = Folder(spark, output)
    items_table = Table(folder / "basket_items", baskets.BASKET_ITEMS_SCHEMA)
    pairs_table = Table(
        folder / "pairs", baskets.PAIR_COUNTS_SCHEMA, merge_sum("item_a", "item_b")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        def read_stored_items() -> DataFrame:
            return filter_to_delivery_range(
                batch_df, items_table.read(), "transactionid"
            )

        batch_items_df = baskets.get_basket_items(batch_df)
        items_table.commit_once(
            label,
            lambda: batch_items_df.join(
                read_stored_items(), items_table.columns, "left_anti"
            ),
        )
        new_items_df = items_table.read_commit(label)
        pairs_table.commit_once(
            label, lambda: baskets.count_added_pairs(new_items_df, read_stored_items())
        )

    stream_df = baskets.filter_purchases(
        clean_events(read_parquet_stream(spark, events, EVENTS_SCHEMA, pace), excluded)
    )
    run_foreach_batch(
        stream_df,
        folder,
        pace,
        process_batch,
        job="baskets",
        source=events,
        excluded=excluded,
    )
    return pairs_table.read()
