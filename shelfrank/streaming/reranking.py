"""Streaming job that re-ranks published lists from new interactions, without retraining."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.factors import ITEM_FACTORS_SCHEMA
from shelfrank.models.recommend import rerank
from shelfrank.operators import lines
from shelfrank.operators.cleaning import (
    WITHHELD_RANGE,
    TimeRange,
    clean_events,
    distinct_pairs,
    distinct_visitors,
)
from shelfrank.operators.lists import build_served_lists, explode_lists
from shelfrank.sources.folder import Folder
from shelfrank.sources.readers import with_line_numbers, read_parquet, read_wide_lists
from shelfrank.sources.scratch import materialize
from shelfrank.sources.table import Table, merge_latest
from shelfrank.streaming.runner import Pace, read_line_stream, run_foreach_batch

_LISTS_SCHEMA = "visitorid bigint, itemids array<bigint>, scores array<double>"


def follow_lists(
    spark: SparkSession,
    deliveries: str,
    lists: str,
    item_factors: str,
    output: str,
    pace: Pace = Pace(),
    excluded: TimeRange | None = WITHHELD_RANGE,
) -> DataFrame:
    """Re-rank each published list by similarity to items the visitor has since interacted with.

    ``deliveries`` are raw CSV files or tables of their lines. Maintains the ``quarantine``,
    ``used`` (distinct visitor-item pairs) and ``lists`` tables. A batch updates lists only for
    visitors who interacted with a new item.
    """
    folder = Folder(spark, output)
    quarantine_table = Table(folder / "quarantine", lines.REJECTED_LINES_SCHEMA)
    interactions_table = Table(folder / "used", "visitorid bigint, itemid bigint")
    lists_table = Table(folder / "lists", _LISTS_SCHEMA, merge_latest("visitorid"))
    item_factors_df = read_parquet(spark, item_factors, ITEM_FACTORS_SCHEMA)

    def build_initial_lists() -> DataFrame:
        served_df = build_served_lists(read_wide_lists(spark, lists))
        deduplicated_df = served_df.selectExpr(
            "visitorid", "array_distinct(itemids) AS itemids"
        )
        return deduplicated_df.selectExpr(
            "*", "array_repeat(0D, size(itemids)) AS scores"
        )

    def find_new_interactions(classified_df: DataFrame) -> DataFrame:
        pairs_df = materialize(
            distinct_pairs(
                clean_events(lines.parse_valid_events(classified_df), excluded)
            )
        )
        return pairs_df.join(
            interactions_table.read(keys=distinct_visitors(pairs_df)),
            interactions_table.columns,
            "left_anti",
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        classified_df = lines.classify_lines(with_line_numbers(batch_df))
        lists_table.commit_once("initial", build_initial_lists)
        quarantine_table.commit_once(
            label, lambda: lines.get_rejected_lines(classified_df)
        )
        interactions_table.commit_once(
            label, lambda: find_new_interactions(classified_df)
        )
        affected_visitors_df = distinct_visitors(interactions_table.read_commit(label))
        lists_table.commit_once(
            label,
            lambda: rerank(
                lists_table.read(keys=affected_visitors_df),
                interactions_table.read(keys=affected_visitors_df),
                item_factors_df,
            ),
        )

    fingerprints = [Folder(spark, path).fingerprint() for path in (lists, item_factors)]
    settings = {
        "source": deliveries,
        "fixed_inputs": fingerprints,
        "excluded": excluded,
    }
    run_foreach_batch(
        read_line_stream(spark, deliveries, pace),
        folder,
        pace,
        process_batch,
        job="rerank",
        **settings
    )
    lists_table.commit_once("initial", build_initial_lists)
    return explode_lists(lists_table.read())
