"""Data profiling to check that an event log and a target list are suitable for training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_union_agg,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from shelfrank.functions.numeric import DAY_MS, floor_to
from shelfrank.operators.cleaning import (
    EVENT_COLUMNS,
    WITHHELD_RANGE,
    TimeRange,
    clean_events,
    is_complete,
)
from shelfrank.operators.joins import with_membership_flag
from shelfrank.operators.splitting import Holdout

# HyperLogLog sketches with 2^15 buckets have a standard error below 0.6%.
SKETCH_BITS = 15
# Each scan task produces one sketch per day. These are pre-aggregated into this many groups.
_SKETCH_GROUPS = 256


def profile_event_log(
    raw_df: DataFrame,
    categorised_df: DataFrame,
    excluded_range: TimeRange = WITHHELD_RANGE,
) -> DataFrame:
    """Summarise in one row what cleaning drops and keeps; ``categorised_df`` lists item IDs."""
    events_df = clean_events(raw_df, excluded_range)
    items_df = events_df.select("itemid").distinct()
    # Separate narrow scans are twice as fast as one aggregate that expands every row five times.
    dfs_by_metric = {
        "visitors": events_df.select("visitorid").distinct(),
        "items": items_df,
        "transactions": events_df.select("transactionid").dropna().distinct(),
        "distinct_rows": events_df.select(EVENT_COLUMNS).distinct(),
        "uncategorised_items": items_df.join(
            categorised_df.select("itemid").distinct(), "itemid", "left_anti"
        ),
    }
    is_clean = is_complete() & ~excluded_range.covers()
    totals_df = raw_df.agg(
        count("*").alias("raw_rows"),
        count_if(~is_complete()).alias("incomplete_rows"),
        count_if(is_complete() & excluded_range.covers()).alias("excluded_rows"),
        count_if(is_clean).alias("clean_rows"),
        F.min(when(is_clean, col("ts_ms"))).alias("first_ms"),
        F.max(when(is_clean, col("ts_ms"))).alias("last_ms"),
    )
    profile_df = totals_df.withColumns(
        {name: df.groupBy().count().scalar() for name, df in dfs_by_metric.items()}
    )
    return profile_df.selectExpr(
        *totals_df.columns,
        "visitors",
        "items",
        "transactions",
        "clean_rows - distinct_rows AS repeated_rows",
        "uncategorised_items",
    )


def estimate_distinct_counts(events_df: DataFrame) -> DataFrame:
    """Estimate distinct visitors, items and pairs per UTC day and overall, in one pass."""
    keys = {
        "visitors": "visitorid",
        "items": "itemid",
        "pairs": "xxhash64(visitorid, itemid)",
    }
    salt = spark_partition_id() % _SKETCH_GROUPS
    partial_sketches_df = events_df.groupBy(
        floor_to("ts_ms", DAY_MS).alias("day_ms"), salt
    ).agg(
        count("*").alias("events"),
        *(
            expr(f"hll_sketch_agg({key}, {SKETCH_BITS}) AS {name}")
            for name, key in keys.items()
        ),
    )
    daily_sketches_df = partial_sketches_df.groupBy("day_ms").agg(
        F.sum("events").alias("events"),
        *(hll_union_agg(name).alias(name) for name in keys),
    )
    daily_counts_df = daily_sketches_df.selectExpr(
        f"string(date_from_unix_date(int(day_ms DIV {DAY_MS}))) AS period",
        "events",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in keys),
    )
    overall_counts_df = daily_sketches_df.selectExpr(
        "'all'",
        "zeroifnull(sum(events))",
        *(f"hll_sketch_estimate(hll_union_agg({name}))" for name in keys),
    )
    return daily_counts_df.union(overall_counts_df)


def compare_weights_by_period(flagged_df: DataFrame) -> DataFrame:
    """Compare each event type's count and weight between the full log and the training set."""
    counts_df = flagged_df.groupBy("event").agg(
        count("*").alias("events"), count_if("in_train").alias("train_events")
    )
    totals_df = counts_df.selectExpr(
        "struct(sum(events) AS events, sum(train_events) AS train_events)"
    )
    return counts_df.withColumn("total", totals_df.scalar()).selectExpr(
        "event",
        "events",
        "total.events / events AS weight",
        "train_events",
        "try_divide(total.train_events, train_events) AS train_weight",
    )


def compute_matrix_shapes(holdout: Holdout) -> DataFrame:
    """Compute the shape and density of the full, train and test matrices, even if empty."""
    pairs_df = holdout.pairs.groupBy("visitorid", "itemid").agg(
        F.sum("events").alias("events")
    )
    full_df = pairs_df.selectExpr("'all' AS matrix", "visitorid", "itemid", "events")
    placeholders_df = full_df.sparkSession.range(1).selectExpr(
        "explode(array('all', 'train', 'test'))", "NULL", "NULL", "0"
    )
    entries_df = full_df.union(
        holdout.by_side().select("side", *full_df.columns[1:])
    ).union(placeholders_df)
    shapes_df = entries_df.groupBy("matrix").agg(
        F.sum("events").alias("events"),
        count_distinct("visitorid").alias("visitors"),
        count_distinct("itemid").alias("items"),
        count("itemid").alias("pairs"),
        F.max("visitorid").alias("max_visitorid"),
        F.max("itemid").alias("max_itemid"),
    )
    return shapes_df.selectExpr(
        "*", "try_divide(pairs, double(visitors) * items) AS density"
    )


def compute_item_coverage(
    flagged_df: DataFrame, categorised_df: DataFrame
) -> DataFrame:
    """Summarise each item's events and flag whether it has training data and a category."""
    item_stats_df = flagged_df.groupBy("itemid").agg(
        count("*").alias("events"),
        count_distinct("visitorid").alias("visitors"),
        F.min("ts_ms").alias("first_ms"),
        bool_or("in_train").alias("in_train"),
    )
    return with_membership_flag(item_stats_df, categorised_df, "itemid", "has_category")


def compute_target_coverage(
    targets_df: DataFrame, flagged_df: DataFrame, model_visitors_df: DataFrame
) -> DataFrame:
    """Report how often each target is listed, their activity and whether they have model factors."""
    target_counts_df = (
        targets_df.filter("visitorid IS NOT NULL").groupBy("visitorid").count()
    )
    activity_df = flagged_df.groupBy("visitorid").agg(
        count_if("in_train").alias("train_events"),
        count_if(~col("in_train")).alias("later_events"),
    )
    coverage_df = (
        target_counts_df.withColumnRenamed("count", "times_listed")
        .join(activity_df, "visitorid", "left")
        .fillna(0)
        .selectExpr(
            "*",
            """CASE WHEN train_events > 0 THEN 'in_train' WHEN later_events > 0 THEN 'after_train'
                    ELSE 'no_events' END AS status""",
        )
    )
    return with_membership_flag(
        coverage_df, model_visitors_df, "visitorid", "has_factors"
    )


def _to_value_struct(name: str, dtype: str) -> Column:
    """Wrap a column in a struct, as ``number`` if it is a bigint and as ``text`` otherwise."""
    number, text = (
        (col(name), lit(None)) if dtype == "bigint" else (lit(None), col(name))
    )
    return struct(
        number.cast("bigint").alias("number"), text.cast("string").alias("text")
    )


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Count rows, null or empty values, distinct non-missing values and text bytes per column."""
    cells_df = df.select(
        posexplode(array(*(_to_value_struct(*column) for column in df.dtypes)))
    )
    value_counts_df = cells_df.groupBy("pos", "col.number", "col.text").count()
    # Cast after aggregating, so only distinct numbers are converted to strings.
    value_sizes_df = value_counts_df.selectExpr(
        "pos", "count", "octet_length(coalesce(string(number), text, '')) AS bytes"
    )
    placeholders_df = df.sparkSession.tvf.explode(lit(list(range(len(df.columns)))))
    stats_df = (
        value_sizes_df.union(
            placeholders_df.selectExpr("col AS pos", "0L AS count", "0 AS bytes")
        )
        .groupBy("pos")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(bytes = 0, count, 0)) AS missing"),
            expr("count_if(bytes > 0) AS distinct_values"),
            expr("sum(count * bytes) AS text_bytes"),
        )
    )
    column_name = lit(df.columns)[col("pos")]
    return stats_df.select(column_name.alias("column_name"), *stats_df.columns[1:])
