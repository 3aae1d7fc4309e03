"""Item category history, derived from the property change log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from shelfrank.operators.cleaning import deduplicate_events
from shelfrank.operators.joins import join_dimension, with_membership_flag

CATEGORY_PROPERTY = "categoryid"
UNKNOWN_CATEGORY = "unknown"

# The range join compares each event with every record of its item, up to this limit. Items with
# more records are treated as hot keys and merged with their events in time order instead.
MAX_COMPARED_RECORDS = 256

# Time buckets span 2^22 ms (70 minutes). An item has at most one row per millisecond, which bounds
# a window over one bucket; a window over an item's buckets grows by 7,500 rows a year.
_TIME_BUCKET_BITS = 22


def _time_bucket() -> Column:
    return shiftright("ts_ms", _TIME_BUCKET_BITS)


def category_rows(properties: DataFrame) -> DataFrame:
    """Select complete records as ``itemid``, ``ts_ms`` and ``category``, keeping duplicates."""
    records = properties.filter(
        f"property = '{CATEGORY_PROPERTY}' "
        "AND itemid IS NOT NULL AND ts_ms IS NOT NULL AND prop_value IS NOT NULL"
    )
    return records.selectExpr("itemid", "ts_ms", "prop_value AS category")


def filter_known_until(records: DataFrame, last_ms: Column) -> DataFrame:
    """Keep records at or before ``last_ms``; a null cutoff returns no rows."""
    return records.filter(col("ts_ms") <= last_ms)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the greatest category per item and timestamp, since the log has no inherent order."""
    return records.groupBy("itemid", "ts_ms").agg(F.max("category").alias("category"))


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each item's latest ``category``, its ``category_ms`` and the item's ``first_ms``."""
    return merge_latest(
        records.selectExpr("*", "ts_ms AS category_ms", "ts_ms AS first_ms")
    )


def merge_latest(summaries: DataFrame) -> DataFrame:
    """Merge ``get_latest_records`` results for parts of the log, regardless of arrival order."""
    return (
        summaries.groupBy("itemid")
        .agg(
            F.max(struct("category_ms", "category")).alias("final"),
            F.min("first_ms").alias("first_ms"),
        )
        .select("itemid", "final.category", "final.category_ms", "first_ms")
    )


def get_current_categories(records: DataFrame) -> DataFrame:
    """Map each ``itemid`` to its latest ``category``."""
    return get_latest_records(records).select("itemid", "category")


def with_category_or_unknown(df: DataFrame, item_categories: DataFrame) -> DataFrame:
    """Add the ``category`` of each row's item, defaulting to ``UNKNOWN_CATEGORY``."""
    return join_dimension(df, item_categories, "itemid", "left").fillna(
        {"category": UNKNOWN_CATEGORY}
    )


def _merge_runs(runs: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Close each open run at the start of the next, merging the two if their categories match."""
    window = Window.partitionBy(*partition_keys).orderBy("valid_from_ms")
    continues_run = (lag("category").over(window) == col("category")) & (
        lag("valid_to_ms").over(window).isNull()
    )
    return (
        runs.withColumns(
            {
                "starts": when(continues_run, 0).otherwise(1),
                "valid_to_ms": coalesce(
                    "valid_to_ms", lead("valid_from_ms").over(window)
                ),
            }
        )
        .withColumn("run", F.sum("starts").over(window))
        .groupBy(*partition_keys, "run", "category")
        .agg(
            F.min("valid_from_ms").alias("valid_from_ms"),
            max_by("valid_to_ms", "valid_from_ms").alias("valid_to_ms"),
            F.sum("records").alias("records"),
        )
    )


def build_validity_periods(records: DataFrame) -> DataFrame:
    """Build contiguous category validity periods (SCD Type 2) for each item.

    Runs of the same category are first found within each time bucket. Only a bucket's first and
    last runs can continue into another bucket, so only those are merged per item.
    """
    columns = ["itemid", "valid_from_ms", "valid_to_ms", "category", "records"]
    initial_runs = deduplicate_records(records).withColumns(
        {
            "slot": _time_bucket(),
            "valid_from_ms": col("ts_ms"),
            "valid_to_ms": lit(None).cast("bigint"),
            "records": lit(1),
        }
    )
    runs = _merge_runs(initial_runs, ["itemid", "slot"])
    interior_bucket = expr("IF(run = 1 OR valid_to_ms IS NULL, NULL, slot)")
    return _merge_runs(
        runs.withColumn("slot", interior_bucket), ["itemid", "slot"]
    ).select(columns)


def _asof_by_range_join(events: DataFrame, records: DataFrame) -> DataFrame:
    versions = deduplicate_records(records).selectExpr(
        "itemid",
        "category",
        "ts_ms AS category_ms",
        "lead(ts_ms) OVER (PARTITION BY itemid ORDER BY ts_ms) AS next_ms",
        "count(*) OVER (PARTITION BY itemid ORDER BY ts_ms) AS past_records",
    )
    range_condition = "category_ms <= ts_ms AND (next_ms IS NULL OR ts_ms < next_ms)"
    return join_dimension(events, versions, "itemid", "left", range_condition).drop(
        "next_ms"
    )


def _asof_by_timeline(events: DataFrame, records: DataFrame) -> DataFrame:
    changes = records.selectExpr(
        "itemid", "ts_ms", "struct(ts_ms AS category_ms, category) AS record"
    )
    timeline = (
        changes.unionByName(events.select("itemid", "ts_ms"), allowMissingColumns=True)
        .groupBy("itemid", "ts_ms")
        .agg(F.max("record").alias("record"))
        .withColumn("slot", _time_bucket())
    )
    item_window = Window.partitionBy("itemid").orderBy("slot")
    preceding_buckets = item_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_forward = timeline.groupBy("itemid", "slot").agg(
        F.max(F.max("record")).over(preceding_buckets).alias("carried_record"),
        F.sum(count("record")).over(preceding_buckets).alias("carried_count"),
    )
    running_window = Window.partitionBy("itemid", "slot").orderBy("ts_ms")
    forward_filled = timeline.join(carried_forward, ["itemid", "slot"]).withColumns(
        {
            "in_force": coalesce(
                F.max("record").over(running_window), "carried_record"
            ),
            "past_records": count("record").over(running_window)
            + zeroifnull("carried_count"),
        }
    )
    asof_lookup = forward_filled.select("itemid", "ts_ms", "in_force.*", "past_records")
    return join_dimension(events, asof_lookup, ["itemid", "ts_ms"])


def with_category_asof(events: DataFrame, records: DataFrame) -> DataFrame:
    """Join each event to its item's latest category record at or before the event time.

    Adds ``category`` and ``category_ms``, both null if there is no match, and ``past_records``, the
    number of records up to that time. Event-record pairs are never materialised.
    """
    hot_items = (
        records.groupBy("itemid").count().filter(f"count > {MAX_COMPARED_RECORDS}")
    )
    if hot_items.isEmpty():
        joined = _asof_by_range_join(events, records)
    else:
        regular_inputs, hot_inputs = (
            [join_dimension(df, hot_items, "itemid", how) for df in (events, records)]
            for how in ("left_anti", "left_semi")
        )
        joined = _asof_by_range_join(*regular_inputs).unionByName(
            _asof_by_timeline(*hot_inputs)
        )
    return joined.selectExpr(
        *events.columns,
        "category",
        "category_ms",
        "zeroifnull(past_records) AS past_records",
    )


def categorise_asof(events: DataFrame, records: DataFrame) -> DataFrame:
    """Add the category as of each event's time, dropping events without one."""
    return (
        with_category_asof(events, records)
        .filter("category IS NOT NULL")
        .drop("past_records")
    )


def categorise_by_final_record(events: DataFrame, records: DataFrame) -> DataFrame:
    """Join each item's latest category record to events strictly before it, dropping all others.

    This leaks future data. It exists to reproduce recommendation lists that were built that way.
    """
    joined = join_dimension(events, get_latest_records(records), "itemid").filter(
        "ts_ms < category_ms"
    )
    return joined.select(*events.columns, "category", "category_ms")


def categorise_or_unknown(events: DataFrame, records: DataFrame) -> DataFrame:
    """Add the as-of category or ``UNKNOWN_CATEGORY``, recording the reason in ``origin``."""
    joined = with_membership_flag(
        with_category_asof(events, records), records, "itemid", "has_records"
    )
    return joined.selectExpr(
        *events.columns,
        f"coalesce(category, '{UNKNOWN_CATEGORY}') AS category",
        """CASE WHEN past_records > 0 THEN 'recorded'
                WHEN has_records THEN 'before_first_record' ELSE 'no_record' END AS origin""",
    )


def filter_events_after_first_record(
    events: DataFrame, records: DataFrame
) -> DataFrame:
    """Keep distinct events that have a category at event time, without running the as-of join."""
    first_seen = records.groupBy("itemid").agg(F.min("ts_ms").alias("first_ms"))
    return deduplicate_events(
        join_dimension(events, first_seen, "itemid").filter("first_ms <= ts_ms")
    )


def compare_joins(events: DataFrame, records: DataFrame) -> DataFrame:
    """Count the events per item that the as-of and final-record joins match or disagree on."""
    final_categories = (
        deduplicate_records(records)
        .groupBy("itemid")
        .agg(count("*").alias("records"), max_by("category", "ts_ms").alias("final"))
    )
    joined = join_dimension(
        with_category_asof(events, records), final_categories, "itemid", "left"
    )
    return (
        joined.fillna({"records": 0})
        .groupBy("itemid")
        .agg(
            expr("count(*) AS events"),
            expr("max(records) AS records"),
            expr("sum(records - past_records) AS future_pairs"),
            expr("count(category) AS with_past"),
            expr("count_if(past_records < records) AS with_future"),
            expr("count_if(past_records < records AND category != final) AS conflicts"),
        )
    )


def build_feature_matrix(items: DataFrame, item_categories: DataFrame) -> DataFrame:
    """Return each item's identity and category features, with the item count per feature."""
    identity_features = (
        items.select("itemid")
        .union(item_categories.select("itemid"))
        .distinct()
        .selectExpr(
            "itemid",
            "'identity' AS kind",
            "string(itemid) AS feature",
            "1L AS feature_items",
        )
    )
    category_sizes = item_categories.groupBy("category").agg(
        count("*").alias("feature_items")
    )
    category_features = join_dimension(
        item_categories, category_sizes, "category"
    ).selectExpr("itemid", "'category' AS kind", "category AS feature", "feature_items")
    return identity_features.unionByName(category_features)
