"""Conversions, lookups and audits for recommendation lists, which come in three formats.

- long: one row per ``visitorid``, ``rank`` and ``itemid``;
- packed: one row per ``visitorid``, with an ``itemids`` array in rank order;
- wide: the published file, with one column per rank.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
)

from shelfrank.operators.cleaning import distinct_visitors
from shelfrank.operators.joins import join_dimension, with_membership_flag

LIST_LENGTH = 100
NOT_FOUND_BODY = "Invalid visitorid"


def pack_lists(ranked_df: DataFrame) -> DataFrame:
    """Convert long lists to packed format, including a ``scores`` array if ``score`` is present."""
    value_cols = [name for name in ("itemid", "score") if name in ranked_df.columns]
    entries = sort_array(collect_list(struct("rank", *value_cols))).alias("entries")
    packed_df = ranked_df.groupBy("visitorid").agg(entries)
    return packed_df.selectExpr(
        "visitorid", *(f"entries.{name} AS {name}s" for name in value_cols)
    )


def explode_lists(packed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert packed lists to long format, keeping ``extra_cols`` and any scores."""
    score_exprs = ["get(scores, pos) AS score"] if "scores" in packed_df.columns else []
    exploded_df = packed_df.selectExpr("*", "posexplode(itemids) AS (pos, itemid)")
    return exploded_df.selectExpr(
        "visitorid", "pos + 1 AS rank", "itemid", *score_exprs, *extra_cols
    )


def explode_distinct_items(packed_df: DataFrame) -> DataFrame:
    """Convert packed lists to long format, keeping only the first ``rank`` of a duplicate item."""
    exploded_df = packed_df.selectExpr(
        "*", "explode(array_distinct(itemids)) AS itemid"
    )
    return exploded_df.selectExpr(
        "visitorid", "int(array_position(itemids, itemid)) AS rank", "itemid"
    )


def to_wide_format(packed_df: DataFrame, width: int = LIST_LENGTH) -> DataFrame:
    """Expand packed lists into the columns ``item_0``, ``item_1``, ..., padding with nulls."""
    item_exprs = (f"get(itemids, {index}) AS item_{index}" for index in range(width))
    return packed_df.selectExpr("visitorid", *item_exprs)


def build_served_lists(lines_df: DataFrame) -> DataFrame:
    """Pack a wide file as the service does: keep each visitor's last line and drop null slots."""
    latest_items = array_compact(max_by("slots", "line_no")).alias("itemids")
    return (
        lines_df.filter("visitorid IS NOT NULL").groupBy("visitorid").agg(latest_items)
    )


def _ids_as_strings(df: DataFrame) -> DataFrame:
    """Return distinct visitor IDs with a string join key, so only plain decimal forms match."""
    return distinct_visitors(df).selectExpr(
        "string(visitorid) AS visitor_text", "visitorid"
    )


def match_requests(requests_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add the matching served ``visitorid`` to each distinct request, or null if there is none."""
    return join_dimension(
        requests_df.distinct(), _ids_as_strings(lines_df), "visitor_text", "left"
    )


def build_responses(requests_df: DataFrame, packed_df: DataFrame) -> DataFrame:
    """Build a response for each distinct request: status 200 with the list as JSON, or 404."""
    bodies_df = packed_df.selectExpr(
        "string(visitorid) AS visitor_text",
        """to_json(struct(string(visitorid) AS visitorid,
                          CAST(itemids AS array<string>) AS itemids)) AS body""",
    )
    distinct_requests_df = requests_df.select("request_id", "visitor_text").distinct()
    return join_dimension(
        distinct_requests_df, bodies_df, "visitor_text", "left"
    ).selectExpr(
        "request_id",
        "IF(body IS NULL, 404, 200) AS status",
        f"coalesce(body, '{NOT_FOUND_BODY}') AS body",
    )


def summarize_missed_requests(
    requests_df: DataFrame, lines_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Aggregate 404 requests by ``visitor_text`` and flag visitors that appear in the event log."""
    request_stats_df = (
        requests_df.distinct()
        .fillna({"visitor_text": ""})
        .groupBy("visitor_text")
        .agg(
            count("*").alias("requests"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
    )
    unmatched_df = request_stats_df.join(
        _ids_as_strings(lines_df), "visitor_text", "left_anti"
    )
    return with_membership_flag(
        unmatched_df, _ids_as_strings(events_df), "visitor_text", "known_visitor"
    )


def audit_lists(
    lines_df: DataFrame,
    targets_df: DataFrame,
    items_df: DataFrame,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Check that every target has exactly one list of ``length`` distinct items from ``items_df``."""
    versions_df = (
        lines_df.filter("visitorid IS NOT NULL")
        .groupBy("visitorid", "slots")
        .agg(count("*").alias("copies"), F.max("line_no").alias("line_no"))
    )
    served_df = versions_df.groupBy("visitorid").agg(
        expr("sum(copies) AS lines"),
        expr("count(*) AS versions"),
        expr("array_compact(max_by(slots, line_no)) AS itemids"),
    )
    exploded_df = served_df.selectExpr(
        "visitorid", "explode(array_distinct(itemids)) AS itemid"
    )
    unknown_counts_df = (
        join_dimension(exploded_df, items_df, "itemid", "left_anti")
        .groupBy("visitorid")
        .agg(expr("int(count(*)) AS unknown_items"))
    )
    target_flags_df = distinct_visitors(targets_df).withColumn("is_target", lit(True))
    audit_df = (
        served_df.join(unknown_counts_df.hint("merge"), "visitorid", "left")
        .join(target_flags_df, "visitorid", "full")
        .selectExpr(
            "visitorid",
            "is_target IS NOT NULL AS is_target",
            "lines",
            "versions",
            "array_size(itemids) AS entries",
            "array_size(itemids) - array_size(array_distinct(itemids)) AS repeats",
            "unknown_items",
        )
        .fillna(0)
    )
    is_valid = f"is_target AND versions = 1 AND entries = {length} AND repeats = 0 AND unknown_items = 0"
    return audit_df.withColumn("ok", expr(is_valid))


def compute_item_exposure(packed_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compare how often each item is recommended with how many visitors interact with it."""
    recommended_df = explode_lists(packed_df).selectExpr(
        "visitorid", "itemid", "rank", "false AS used"
    )
    interactions_df = events_df.selectExpr("visitorid", "itemid", "NULL", "true")
    pairs_df = (
        recommended_df.union(interactions_df)
        .groupBy("visitorid", "itemid")
        .agg(F.min("rank").alias("rank"), F.max("used").alias("used"))
    )
    return pairs_df.groupBy("itemid").agg(
        expr("count(rank) AS lists"),
        expr("min(rank) AS best_rank"),
        expr("count_if(used) AS visitors"),
        expr("count_if(used AND rank IS NOT NULL) AS served_visitors"),
    )


def diff_lists(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the packed lists after upserting ``updates_df``, with the action applied to each."""
    old_df = existing_df.selectExpr("visitorid", "itemids AS old_ids")
    new_df = updates_df.selectExpr("visitorid", "itemids AS new_ids")
    return old_df.join(new_df, "visitorid", "full").selectExpr(
        "visitorid",
        "coalesce(new_ids, old_ids) AS itemids",
        """CASE WHEN new_ids IS NULL THEN 'kept' WHEN old_ids IS NULL THEN 'inserted'
                ELSE 'replaced' END AS action""",
        "array_size(array_intersect(new_ids, old_ids)) AS shared_items",
    )
