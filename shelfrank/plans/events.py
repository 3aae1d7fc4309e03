"""Queries that clean, profile, weight and split the event log."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.feedback import build_feedback_matrix
from shelfrank.operators import cleaning, profiles, weighting
from shelfrank.operators.ordering import top_k_items
from shelfrank.operators.splitting import (
    EVALUATION_RATIO,
    Holdout,
    with_split_labels,
    with_train_flag,
)
from shelfrank.plans.shop import ShopTables


def numbered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the event log and add a contiguous row index in chronological order."""
    return cleaning.with_chronological_index(ShopTables(spark, data_dir).events)


def deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned events."""
    return cleaning.merge_duplicate_events(
        cleaning.clean_events(ShopTables(spark, data_dir).raw_events)
    )


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rows dropped and retained by cleaning, and count items without a category."""
    shop = ShopTables(spark, data_dir)
    return profiles.profile_event_log(shop.raw_events, shop.category_rows)


def estimated_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors, items and visitor-item pairs per day and overall."""
    return profiles.estimate_distinct_counts(ShopTables(spark, data_dir).events)


def event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and earliest timestamp of each event type in the cleaned log."""
    return weighting.count_events_by_type(ShopTables(spark, data_dir).events)


def type_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event type's count and weight, overall and in the training period."""
    return profiles.compare_weights_by_period(
        with_train_flag(ShopTables(spark, data_dir).events)
    )


def scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an inverse-frequency weight and a recency score to each cleaned event."""
    return weighting.with_scores(ShopTables(spark, data_dir).events)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the inverse-frequency weights for each visitor-item pair."""
    return weighting.build_interaction_matrix(ShopTables(spark, data_dir).events)


def feedback_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feedback matrix, weighted by inverse event frequency and recency."""
    return build_feedback_matrix(
        *ShopTables(spark, data_dir).job_arguments("visitor_events")
    )


def indexed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the interaction matrix with its sparse IDs and contiguous row and column indexes."""
    events = ShopTables(spark, data_dir).events
    indexed = weighting.with_matrix_indexes(
        weighting.build_interaction_matrix(events), events
    )
    return indexed.select("visitorid", "itemid", "visitor_index", "item_index", "score")


def favourite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's top 10 items by interaction score."""
    return top_k_items(
        weighting.build_interaction_matrix(ShopTables(spark, data_dir).events), 10
    )


def event_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the events 80:20 chronologically and label cold starts in the holdout set."""
    return with_split_labels(
        with_train_flag(ShopTables(spark, data_dir).events, EVALUATION_RATIO)
    )


def split_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train and test matrices for the collaborative filtering model."""
    events = ShopTables(spark, data_dir).events
    return Holdout.weighted(
        with_train_flag(events), weighting.compute_event_weights(events)
    ).by_side()


def matrix_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and density of the full, train and test matrices."""
    return profiles.compute_matrix_shapes(
        Holdout.counted(with_train_flag(ShopTables(spark, data_dir).events))
    )


def item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each candidate item has training history and a category."""
    shop = ShopTables(spark, data_dir)
    return profiles.compute_item_coverage(
        with_train_flag(shop.events), shop.category_rows
    )


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which target visitors are duplicated, have training history or need a fallback."""
    shop = ShopTables(spark, data_dir)
    flagged_events = with_train_flag(shop.events)
    return profiles.compute_target_coverage(
        shop.target_rows, flagged_events, shop.model.visitors
    )
