"""Streaming job that refreshes the ranking model and the target visitors' recommendations."""

from contextlib import closing
from dataclasses import replace
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.jobs.ingestion import open_interactions_table
from shelfrank.models.catalogue import Catalogue
from shelfrank.models.warp import PARAMETERS_SCHEMA, WarpSettings, to_model, train
from shelfrank.models.warp_stages import ITEM, VISITOR
from shelfrank.operators import weighting
from shelfrank.operators.cleaning import (
    EVENT_COLUMNS,
    WITHHELD_RANGE,
    TimeRange,
    clean_events,
    distinct_visitors,
)
from shelfrank.operators.lists import LIST_LENGTH, explode_lists
from shelfrank.sources.folder import Folder
from shelfrank.sources.readers import EVENTS_SCHEMA, read_target_visitors
from shelfrank.sources.scratch import materialize
from shelfrank.sources.table import Table, merge_latest
from shelfrank.streaming.runner import Pace, read_parquet_stream, run_foreach_batch

_LISTS_SCHEMA = (
    "visitorid bigint, itemids array<bigint>, scores array<double>, published_in string"
)


def follow_model(
    spark: SparkSession,
    events: str,
    targets: str,
    output: str,
    length: int = LIST_LENGTH,
    warp: WarpSettings = WarpSettings(),
    pace: Pace = Pace(),
    excluded: TimeRange | None = WITHHELD_RANGE,
) -> DataFrame:
    """Train the ranking model incrementally on incoming events and republish the affected lists.

    Each batch warm-starts from the saved vectors and runs ``warp.epochs`` epochs. It trains on the
    full history of the batch's visitors, so that their older interests are not forgotten, and then
    refreshes the lists of the target visitors among them. Only the stored rows for those visitors
    and for the items are merged. Maintains the ``tallies``, ``types``, ``parameters`` and ``lists``
    tables, and returns the current lists with the batch that published each.
    """
    folder = Folder(spark, output)
    interactions_table = open_interactions_table(spark, output)
    type_counts_table = Table(
        folder / "types", weighting.TYPE_COUNTS_SCHEMA, weighting.merge_type_counts
    )
    parameters_table = Table(
        folder / "parameters", PARAMETERS_SCHEMA, merge_latest("kind", "id")
    )
    lists_table = Table(folder / "lists", _LISTS_SCHEMA, merge_latest("visitorid"))

    def load_parameters(visitors_df: DataFrame) -> DataFrame:
        keys_df = visitors_df.selectExpr(f"{VISITOR} AS kind", "visitorid AS id")
        item_parameters_df = parameters_table.read().filter(f"kind = {ITEM}")
        return materialize(
            parameters_table.read(keys=keys_df).union(item_parameters_df)
        )

    def retrain_model(active_visitors_df: DataFrame, label: str) -> DataFrame:
        history_df = weighting.score_pair_stats(
            interactions_table.read(keys=active_visitors_df), type_counts_table.read()
        )
        pairs_df = materialize(history_df.select("visitorid", "itemid", "score"))
        # Seed by label so negative samples differ between batches but are reproducible on replay.
        batch_settings = replace(warp, seed=warp.seed + crc32(label.encode()))
        return train(
            pairs_df, batch_settings, start=load_parameters(active_visitors_df)
        )

    def republish_lists(active_visitors_df: DataFrame, label: str) -> None:
        affected_visitors_df = active_visitors_df.intersect(
            distinct_visitors(read_target_visitors(spark, targets))
        )
        model = to_model(load_parameters(affected_visitors_df))
        with closing(Catalogue(model.items)) as catalogue:
            updated_lists_df = catalogue.top_items(model.visitors, length)
            lists_table.commit(
                updated_lists_df.withColumn("published_in", lit(label)), label
            )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        interactions_table.commit_once(
            label, lambda: weighting.aggregate_pair_stats(batch_df)
        )
        batch_stats_df = interactions_table.read_commit(label)
        type_counts_table.commit_once(
            label, lambda: weighting.merge_type_counts(batch_stats_df)
        )
        parameters_table.commit_once(
            label, lambda: retrain_model(distinct_visitors(batch_stats_df), label)
        )
        if not lists_table.has(label):
            republish_lists(distinct_visitors(batch_stats_df), label)

    stream_df = clean_events(
        read_parquet_stream(spark, events, EVENTS_SCHEMA, pace), excluded
    ).select(EVENT_COLUMNS)
    settings = {"source": events, "factors": warp.factors, "excluded": excluded}
    run_foreach_batch(
        stream_df, folder, pace, process_batch, job="model refresh", **settings
    )
    return explode_lists(lists_table.read(), "published_in")
