"""Attribution of visitor events to the preceding lookup requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, struct

from shelfrank.functions.numeric import floor_to
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.lists import explode_distinct_items


def _match_latest_requests(
    requests: DataFrame, events: DataFrame, max_delay_ms: int
) -> DataFrame:
    """Find the latest ``request_id`` within the delay, if any, for each visitor and event time.

    Timestamps are bucketed by the length of the attribution window, and each request is replicated
    to the two buckets it can match. With one row per millisecond, this bounds the window partition
    size even for a high-volume visitor such as a monitoring bot.
    """
    bucket_ms = max_delay_ms + 1
    bucket = floor_to("ts_ms", bucket_ms)
    bucketed_requests = requests.select(
        "visitorid",
        explode(array(bucket, bucket + bucket_ms)).alias("slot"),
        "ts_ms",
        struct("ts_ms", "request_id").alias("call"),
    )
    running_window = Window.partitionBy("visitorid", "slot").orderBy("ts_ms")
    return (
        bucketed_requests.unionByName(
            events.select("visitorid", bucket.alias("slot"), "ts_ms"), True
        )
        .groupBy("visitorid", "slot", "ts_ms")
        .agg(F.max(F.max("call")).over(running_window).alias("call"))
        .filter(f"ts_ms >= slot AND ts_ms - call.ts_ms <= {max_delay_ms}")
        .select("visitorid", "ts_ms", "call.request_id")
    )


def count_lookup_outcomes(
    requests: DataFrame, packed_lists: DataFrame, events: DataFrame, max_delay_ms: int
) -> DataFrame:
    """Count the events within ``max_delay_ms`` after each distinct answered request.

    Each event is attributed to its visitor's latest request, with ties going to the highest id.
    ``hits`` counts events on recommended items, and ``best_rank`` is the minimum rank of any hit.
    """
    matched_requests = _match_latest_requests(requests, events, max_delay_ms)
    attributed = join_dimension(events, matched_requests, ["visitorid", "ts_ms"])
    outcomes = (
        join_dimension(
            attributed,
            explode_distinct_items(packed_lists).hint("merge"),
            ["visitorid", "itemid"],
            "left",
        )
        .groupBy("request_id")
        .agg(
            expr("count(*) AS events"),
            expr("count(rank) AS hits"),
            expr("count_if(rank > 0 AND event = 'transaction') AS purchases"),
            expr("min(rank) AS best_rank"),
        )
    )
    all_requests = requests.select("request_id", "visitorid").join(
        outcomes, "request_id", "left"
    )
    return all_requests.fillna(0, ["events", "hits", "purchases"])
