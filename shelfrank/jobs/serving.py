"""Serving jobs that load and refresh published recommendation lists and answer lookups."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.inputs import load_events
from shelfrank.models.catalogue import Catalogue
from shelfrank.models.factors import FactorModel
from shelfrank.operators.attribution import count_lookup_outcomes
from shelfrank.operators.cleaning import WITHHELD_RANGE, TimeRange, distinct_visitors
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.lists import (
    LIST_LENGTH,
    build_responses,
    diff_lists,
    match_requests,
    build_served_lists,
    explode_lists,
    to_wide_format,
)
from shelfrank.sources.folder import Folder
from shelfrank.sources.readers import (
    read_lookup_requests,
    read_target_visitors,
    read_wide_lists,
)
from shelfrank.sources.run import write_csv_if_missing, open_run, load_or_build_table
from shelfrank.sources.scratch import materialize
from shelfrank.sources.table import Table, merge_latest


def answer_lookups(
    spark: SparkSession, lists: str, requests: str, output: str
) -> DataFrame:
    """Answer each lookup request from a wide-format list file with the visitor's items or a 404.

    Writes the ``responses`` table.
    """
    run_dir = open_run(spark, output, [lists, requests], job="lookup")
    served_df = build_served_lists(read_wide_lists(spark, lists))
    requests_df = read_lookup_requests(spark, requests)
    return load_or_build_table(
        run_dir / "responses", lambda: build_responses(requests_df, served_df)
    )


def attribute_lookups(
    spark: SparkSession,
    lists: str,
    requests: str,
    events: str,
    output: str,
    max_delay_ms: int = 1_800_000,
    excluded: TimeRange | None = WITHHELD_RANGE,
) -> DataFrame:
    """Attribute a visitor's later interactions and purchases to the lookups that served the items.

    Writes the ``outcomes`` table.
    """
    settings = {"job": "attribution", "delay": max_delay_ms, "excluded": excluded}
    run_dir = open_run(spark, output, [lists, requests, events], **settings)

    def build_outcomes() -> DataFrame:
        wide_df = read_wide_lists(spark, lists)
        events_df = load_events(spark, events, excluded)
        matched_df = match_requests(read_lookup_requests(spark, requests), wide_df)
        answered_df = materialize(
            matched_df.filter("visitorid IS NOT NULL").drop("visitor_text")
        )
        return count_lookup_outcomes(
            answered_df, build_served_lists(wide_df), events_df, max_delay_ms
        )

    return load_or_build_table(run_dir / "outcomes", build_outcomes)


def load_lists(spark: SparkSession, lists: str, output: str) -> DataFrame:
    """Unpivot a wide-format list file of any width into (visitor, rank, item) rows.

    Writes the ``entries`` table.
    """
    run_dir = open_run(spark, output, [lists], job="load lists")
    return load_or_build_table(
        run_dir / "entries",
        lambda: explode_lists(build_served_lists(read_wide_lists(spark, lists))),
    )


def _recommend_from_stored_model(
    model: str, targets_df: DataFrame, length: int
) -> DataFrame:
    factor_model = FactorModel.load(targets_df.sparkSession, model)
    return Catalogue(factor_model.items).top_items(
        factor_model.for_visitors(distinct_visitors(targets_df)), length
    )


def export_lists(
    spark: SparkSession,
    targets: str,
    model: str,
    output: str,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Export recommendations for new target visitors from a saved model, without retraining.

    Writes the wide-format file ``recommendations.csv``, with one line per target row whose visitor
    is in the model.
    """
    run_dir = open_run(spark, output, [targets, model], job="export", length=length)
    targets_df = read_target_visitors(spark, targets)

    def build_export() -> DataFrame:
        lists_df = _recommend_from_stored_model(model, targets_df, length)
        return to_wide_format(join_dimension(targets_df, lists_df, "visitorid"), length)

    export_file = run_dir / "recommendations.csv"
    write_csv_if_missing(export_file, build_export)
    exported_df = read_wide_lists(spark, export_file.path)
    return to_wide_format(exported_df.withColumnRenamed("slots", "itemids"), length)


def open_lookup_table(spark: SparkSession, output: str) -> Table:
    """Open the table that holds every visitor's current recommendation list."""
    schema = "visitorid bigint, itemids array<bigint>"
    return Table(Folder(spark, output) / "lookup", schema, merge_latest("visitorid"))


def roll_out_lists(
    spark: SparkSession,
    lists: str,
    targets: str,
    model: str,
    output: str,
    release: str,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Upsert a saved model's lists for the targets into the lookup table and return the diff.

    Maintains the ``lookup`` table, which the first run seeds from the wide-format file ``lists``.
    Rerunning a ``release`` name that was already committed only returns its diff.
    """
    table = open_lookup_table(spark, output)
    table.commit_once(
        "initial", lambda: build_served_lists(read_wide_lists(spark, lists))
    )
    commit_label = f"release-{release}"
    targets_df = read_target_visitors(spark, targets)
    table.commit_once(
        commit_label, lambda: _recommend_from_stored_model(model, targets_df, length)
    )
    return diff_lists(table.read(before=commit_label), table.read_commit(commit_label))
