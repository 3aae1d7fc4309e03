"""Event weighting by inverse frequency and recency, and the resulting visitor-item matrices."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from shelfrank.functions.numeric import stable_sum
from shelfrank.operators.joins import collect_if_small, join_dimension
from shelfrank.operators.ordering import build_id_index
from shelfrank.sources.scratch import materialize

# Event types come from the data, so a faulty tracker can make their cardinality unbounded.
MAX_BROADCAST_TYPES = 10_000

# Aggregates per visitor, item and event type, sufficient to rescore a pair under any weights.
PAIR_STATS_SCHEMA = (
    "visitorid bigint, itemid bigint, event string, "
    "events bigint, first_ms bigint, last_ms bigint, total_ms decimal(38,0)"
)
TYPE_COUNTS_SCHEMA = "event string, events bigint, first_ms bigint"


def _with_weights(type_counts_df: DataFrame) -> DataFrame:
    """Compute ``weight`` and ``origin_ms`` per event type from ``TYPE_COUNTS_SCHEMA`` rows."""
    local_counts = collect_if_small(type_counts_df, MAX_BROADCAST_TYPES)
    if local_counts is None:
        type_counts_df = materialize(type_counts_df)
        total, origin_ms = type_counts_df.agg(
            F.sum("events"), F.min("first_ms")
        ).first()
    else:
        type_counts_df = type_counts_df.sparkSession.createDataFrame(local_counts)
        total = pc.sum(local_counts["events"]).as_py()
        origin_ms = pc.min(local_counts["first_ms"]).as_py()
    weights_df = type_counts_df.selectExpr(
        "event", f"{total or 0}L / events AS weight", f"{origin_ms or 0}L AS origin_ms"
    )
    return weights_df if local_counts is None else broadcast(weights_df)


def count_events_by_type(events_df: DataFrame) -> DataFrame:
    """Return the count (``events``) and earliest timestamp (``first_ms``) of each event type."""
    return events_df.groupBy("event").agg(
        count("*").alias("events"), F.min("ts_ms").alias("first_ms")
    )


def compute_event_weights(events_df: DataFrame) -> DataFrame:
    """Weight each event type by its inverse frequency, so a rare purchase outweighs a view.

    Columns: ``event``, ``weight`` and ``origin_ms``, the time from which recency is measured.
    """
    return _with_weights(count_events_by_type(events_df))


def with_scores(events_df: DataFrame, weights_df: DataFrame | None = None) -> DataFrame:
    """Add ``score`` (the event's weight) and ``recency_score`` (weight * time since ``origin_ms``).

    Weights are computed from ``events_df`` unless supplied, for example from the training period.
    Events whose type has no weight are dropped.
    """
    weights_df = compute_event_weights(events_df) if weights_df is None else weights_df
    return join_dimension(events_df, weights_df, "event").selectExpr(
        *events_df.columns,
        "weight AS score",
        "weight * (ts_ms - origin_ms) AS recency_score",
    )


def aggregate_pair_scores(
    scored_df: DataFrame, score_col: str = "score", by: tuple[str, ...] = ()
) -> DataFrame:
    """Count events and sum ``score_col`` for each visitor-item pair."""
    return scored_df.groupBy(*by, "visitorid", "itemid").agg(
        count("*").alias("events"), stable_sum(score_col).alias("score")
    )


def build_interaction_matrix(events_df: DataFrame) -> DataFrame:
    """Build the visitor-item matrix of summed inverse-frequency weights."""
    return aggregate_pair_scores(with_scores(events_df)).drop("events")


def feedback(events_df: DataFrame) -> DataFrame:
    """Build the implicit feedback matrix, weighted by inverse frequency and recency."""
    return aggregate_pair_scores(with_scores(events_df), "recency_score").drop("events")


def with_matrix_indexes(pairs_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Add contiguous ``visitor_index`` and ``item_index`` values for the IDs in ``events_df``."""
    indexed_df = join_dimension(
        pairs_df, build_id_index(events_df, "visitorid", "visitor_index"), "visitorid"
    )
    return join_dimension(
        indexed_df, build_id_index(events_df, "itemid", "item_index"), "itemid"
    )


def aggregate_pair_stats(events_df: DataFrame) -> DataFrame:
    """Aggregate events into mergeable, weight-independent ``PAIR_STATS_SCHEMA`` rows."""
    return merge_tallies(
        events_df.selectExpr(
            "*",
            "1L AS events",
            "ts_ms AS first_ms",
            "ts_ms AS last_ms",
            "CAST(ts_ms AS decimal(38,0)) AS total_ms",
        )
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge pair statistics from multiple batches."""
    return tallies.groupBy("visitorid", "itemid", "event").agg(
        F.sum("events").alias("events"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("total_ms").alias("total_ms"),
    )


def merge_type_counts(counts: DataFrame) -> DataFrame:
    """Merge type counts or pair statistics from multiple batches into ``TYPE_COUNTS_SCHEMA`` rows."""
    return counts.groupBy("event").agg(
        F.sum("events").alias("events"), F.min("first_ms").alias("first_ms")
    )


def score_pair_stats(
    tallies: DataFrame, type_counts_df: DataFrame | None = None
) -> DataFrame:
    """Score pairs as a full recompute would; for a subset, pass the global ``type_counts_df``.

    Columns: the pair, ``events``, ``first_ms``, ``last_ms``, ``score`` and ``recency_score``.
    """
    type_counts_df = (
        merge_type_counts(tallies) if type_counts_df is None else type_counts_df
    )
    elapsed_ms_expr = (
        "CAST(total_ms - CAST(origin_ms AS decimal(19,0)) * events AS double)"
    )
    return (
        join_dimension(tallies, _with_weights(type_counts_df), "event")
        .groupBy("visitorid", "itemid")
        .agg(
            F.sum("events").alias("events"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            stable_sum("weight * events").alias("score"),
            stable_sum(f"weight * {elapsed_ms_expr}").alias("recency_score"),
        )
    )
