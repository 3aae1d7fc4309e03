"""Jobs that incrementally load delivered files into persistent tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfrank.operators import increments, lines, weighting
from shelfrank.operators.cleaning import WITHHELD_RANGE, TimeRange, clean_events
from shelfrank.sources import readers
from shelfrank.sources.folder import Folder
from shelfrank.sources.scratch import materialize
from shelfrank.sources.table import Table, merge_equal_rows


def _append_new_lines(table: Table, lines_df: DataFrame) -> None:
    existing_df = increments.filter_to_delivery_range(
        lines_df, table.read(), "file_name"
    )
    table.commit(lines_df.join(existing_df, ["file_name", "line_no"], "left_anti"))


def _validate_deliveries(
    spark: SparkSession, deliveries: str, output: str
) -> DataFrame:
    """Quarantine malformed lines and return the valid events."""
    classified_df = lines.classify_lines(readers.read_event_lines(spark, deliveries))
    quarantine_table = Table(
        Folder(spark, output) / "quarantine", lines.REJECTED_LINES_SCHEMA
    )
    _append_new_lines(quarantine_table, lines.get_rejected_lines(classified_df))
    return lines.parse_valid_events(classified_df)


def ingest_deliveries(spark: SparkSession, deliveries: str, output: str) -> DataFrame:
    """Load raw event deliveries into a typed table, quarantining malformed lines.

    Maintains the ``events`` and ``quarantine`` tables. Lines are keyed by file name and line
    number, so reloading a file is idempotent.
    """
    events_table = Table(Folder(spark, output) / "events", lines.VALID_LINES_SCHEMA)
    _append_new_lines(events_table, _validate_deliveries(spark, deliveries, output))
    return events_table.read()


def merge_deliveries(
    spark: SparkSession, events: str, deliveries: str, output: str
) -> DataFrame:
    """Append delivered events to the event log, skipping those already present.

    Maintains the ``log`` and ``quarantine`` tables. The first run seeds ``log`` from ``events``.
    """
    log_table = Table(
        Folder(spark, output) / "log", f"{readers.EVENTS_SCHEMA}, inserted boolean"
    )
    log_table.commit_once(
        "initial",
        lambda: readers.read_events(spark, events).withColumn("inserted", lit(False)),
    )
    incoming_df = materialize(
        _validate_deliveries(spark, deliveries, output).drop("file_name", "line_no")
    )
    log_table.commit(
        increments.find_new_rows(incoming_df, log_table.read()).withColumn(
            "inserted", lit(True)
        )
    )
    return log_table.read()


def update_property_snapshot(
    spark: SparkSession, properties: str, output: str
) -> DataFrame:
    """Upsert a batch of the property change log into the snapshot of current values.

    Maintains the tables ``snapshot``, ``quarantine`` (rows with nulls) and ``times`` (used to count
    versions). Batches may arrive out of order and may be replayed.
    """
    output_dir = Folder(spark, output)
    quarantine_table = Table(
        output_dir / "quarantine", readers.ITEM_PROPERTIES_SCHEMA, merge_equal_rows
    )
    times_table = Table(output_dir / "times", increments.PROPERTY_TIMES_SCHEMA)
    snapshot_table = Table(
        output_dir / "snapshot",
        increments.PROPERTY_SNAPSHOT_SCHEMA,
        increments.merge_snapshots,
    )

    changes_df = readers.read_item_properties(spark, properties)
    is_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in changes_df.columns)
    )
    valid_df = changes_df.filter(is_complete)
    quarantine_table.commit(changes_df.filter(~is_complete).distinct())
    times_table.commit(
        increments.find_new_rows(
            valid_df.select(times_table.columns), times_table.read()
        )
    )
    changed_keys_df = valid_df.select("itemid", "property").distinct()
    snapshot_table.commit(
        increments.compute_snapshot_changes(
            valid_df, times_table.read(keys=changed_keys_df)
        )
    )
    return snapshot_table.read()


def open_interactions_table(spark: SparkSession, output: str) -> Table:
    """Open the interactions table. Weights are not stored because every delivery changes them."""
    return Table(
        Folder(spark, output) / "tallies",
        weighting.PAIR_STATS_SCHEMA,
        weighting.merge_tallies,
    )


def add_interactions(
    spark: SparkSession,
    events: str,
    output: str,
    delivery: str,
    period: TimeRange | None = None,
    excluded: TimeRange | None = WITHHELD_RANGE,
) -> None:
    """Upsert events, optionally filtered to ``period``, into the interactions table.

    Earlier events are not reprocessed. A ``delivery`` name that was already committed is skipped.
    """
    incoming_df = clean_events(readers.read_events(spark, events), excluded)
    if period:
        incoming_df = incoming_df.filter(period.covers())
    open_interactions_table(spark, output).commit_once(
        delivery, lambda: weighting.aggregate_pair_stats(incoming_df)
    )


def read_interactions(spark: SparkSession, output: str, delivery: str) -> DataFrame:
    """Score the stored interactions. ``action`` shows how ``delivery`` changed each pair."""
    table = open_interactions_table(spark, output)
    key_cols = ["visitorid", "itemid"]
    delivery_counts_df = (
        table.read_commit(delivery)
        .groupBy(key_cols)
        .agg(F.sum("events").alias("delivered"))
    )
    scored_df = weighting.score_pair_stats(table.read()).join(
        delivery_counts_df, key_cols, "left"
    )
    action_expr = """CASE WHEN delivered IS NULL THEN 'kept' WHEN delivered = events THEN 'inserted'
                     ELSE 'updated' END AS action"""
    return scored_df.selectExpr(*key_cols, "events", "last_ms", "score", action_expr)
