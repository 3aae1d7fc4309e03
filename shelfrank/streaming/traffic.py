"""Streaming job that monitors requests to the lookup service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfrank.functions.numeric import HOUR_MS, floor_to
from shelfrank.operators.increments import filter_to_delivery_range
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.lists import match_requests
from shelfrank.sources.folder import Folder
from shelfrank.sources.readers import LOOKUP_REQUESTS_SCHEMA, read_wide_lists
from shelfrank.sources.table import Table, merge_latest
from shelfrank.streaming.runner import Pace, read_parquet_stream, run_foreach_batch

_REQUESTS_SCHEMA = "request_id bigint, ts_ms bigint, hour_ms bigint, visitorid bigint"
_HOURLY_COUNTS_SCHEMA = (
    "hour_ms bigint, requests bigint, found bigint, missed bigint, visitors bigint"
)


def _recompute_hourly_counts(
    requests: DataFrame, new_requests_df: DataFrame
) -> DataFrame:
    """Recompute counts for hours with new requests, as distinct visitor counts aren't additive."""
    hours_df = new_requests_df.select("hour_ms").distinct()
    affected_requests_df = join_dimension(
        filter_to_delivery_range(new_requests_df, requests, "hour_ms"),
        hours_df,
        "hour_ms",
        "left_semi",
    )
    return affected_requests_df.groupBy("hour_ms").agg(
        expr("count(*) AS requests"),
        expr("count(visitorid) AS found"),
        expr("count_if(visitorid IS NULL) AS missed"),
        expr("count(DISTINCT visitorid) AS visitors"),
    )


def follow_lookups(
    spark: SparkSession, requests: str, lists: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Match incoming lookup requests against the published lists and track hourly misses.

    Maintains the deduplicated ``requests`` table and the ``hours`` table.
    """
    folder = Folder(spark, output)
    requests_table = Table(folder / "requests", _REQUESTS_SCHEMA)
    hourly_counts_table = Table(
        folder / "hours", _HOURLY_COUNTS_SCHEMA, merge_latest("hour_ms")
    )
    published_lists_df = read_wide_lists(spark, lists)

    def find_new_requests(batch_df: DataFrame) -> DataFrame:
        existing_df = filter_to_delivery_range(batch_df, requests_table.read(), "ts_ms")
        new_requests_df = match_requests(batch_df, published_lists_df).join(
            existing_df, "request_id", "left_anti"
        )
        return new_requests_df.withColumn("hour_ms", floor_to("ts_ms", HOUR_MS))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        requests_table.commit_once(label, lambda: find_new_requests(batch_df))
        hourly_counts_table.commit_once(
            label,
            lambda: _recompute_hourly_counts(
                requests_table.read(), requests_table.read_commit(label)
            ),
        )

    stream_df = read_parquet_stream(spark, requests, LOOKUP_REQUESTS_SCHEMA, pace)
    run_foreach_batch(
        stream_df, folder, pace, process_batch, job="lookup traffic", source=requests
    )
    return hourly_counts_table.read()
