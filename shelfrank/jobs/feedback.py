"""Jobs that work on the feedback matrix directly, without training a model."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.inputs import load_events
from shelfrank.models.neighbours import recommend_from_neighbours
from shelfrank.operators.cleaning import WITHHELD_RANGE, TimeRange, distinct_visitors
from shelfrank.operators.lists import LIST_LENGTH
from shelfrank.operators.weighting import feedback
from shelfrank.sources.readers import read_target_visitors
from shelfrank.sources.run import open_run, load_or_build_table
from shelfrank.sources.scratch import materialize


def build_feedback_matrix(
    spark: SparkSession,
    events: str,
    output: str,
    excluded: TimeRange | None = WITHHELD_RANGE,
) -> DataFrame:
    """Build an implicit feedback matrix from the event log, weighted by rarity and recency.

    Writes the ``feedback`` table.
    """
    run_dir = open_run(spark, output, [events], job="feedback", excluded=excluded)
    return load_or_build_table(
        run_dir / "feedback", lambda: feedback(load_events(spark, events, excluded))
    )


def recommend_by_neighbours(
    spark: SparkSession,
    events: str,
    targets: str,
    output: str,
    neighbours: int = 50,
    length: int = LIST_LENGTH,
    excluded: TimeRange | None = WITHHELD_RANGE,
) -> DataFrame:
    """Recommend unseen items to each target visitor using user-based nearest neighbours.

    Writes the ``lists`` table.
    """
    settings = {"job": "neighbours", "neighbours": neighbours, "length": length}
    run_dir = open_run(spark, output, [events, targets], **settings, excluded=excluded)

    def build_lists() -> DataFrame:
        feedback_df = materialize(feedback(load_events(spark, events, excluded)))
        targets_df = distinct_visitors(read_target_visitors(spark, targets))
        return recommend_from_neighbours(feedback_df, targets_df, neighbours, length)

    return load_or_build_table(run_dir / "lists", build_lists)
