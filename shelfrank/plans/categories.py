"""Queries for item and event categories, and visitor behaviour by category."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import categories, interests
from shelfrank.operators.cleaning import deduplicate_events
from shelfrank.operators.splitting import Holdout, train_end, with_train_flag
from shelfrank.operators.weighting import compute_event_weights, with_scores
from shelfrank.plans.shop import ShopTables
from shelfrank.sources.scratch import materialize


def category_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the property log to one category record per item and timestamp."""
    return categories.deduplicate_records(ShopTables(spark, data_dir).category_rows)


def category_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's category validity periods from the property change log."""
    return categories.build_validity_periods(ShopTables(spark, data_dir).category_rows)


def events_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated events to their category as of event time, dropping unmatched events."""
    shop = ShopTables(spark, data_dir)
    return categories.categorise_asof(
        deduplicate_events(shop.events), shop.category_rows
    )


def events_with_final_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item's final category record to the deduplicated events that precede it."""
    shop = ShopTables(spark, data_dir)
    return categories.categorise_by_final_record(
        deduplicate_events(shop.events), shop.category_rows
    )


def events_with_any_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a category to every event, using a placeholder for uncategorised events."""
    shop = ShopTables(spark, data_dir)
    return categories.categorise_or_unknown(shop.events, shop.category_rows)


def join_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per item how many events each category join keeps, and where the two disagree."""
    shop = ShopTables(spark, data_dir)
    return categories.compare_joins(shop.events, shop.category_rows)


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hybrid model's item-feature matrix as of the end of the training period."""
    shop = ShopTables(spark, data_dir)
    train_records_df = categories.filter_known_until(
        shop.category_rows, train_end(with_train_flag(shop.events))
    )
    return categories.build_feature_matrix(
        shop.items, materialize(categories.get_current_categories(train_records_df))
    )


def _build_split_matrices(
    filtered_df: DataFrame, all_events_df: DataFrame
) -> DataFrame:
    return Holdout.weighted(
        with_train_flag(materialize(filtered_df)), compute_event_weights(all_events_df)
    ).by_side()


def hybrid_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hybrid model's train and test matrices from events with a category at event time."""
    shop = ShopTables(spark, data_dir)
    events_df = shop.events
    return _build_split_matrices(
        categories.filter_events_after_first_record(events_df, shop.category_rows),
        events_df,
    )


def final_category_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train and test matrices from the events that precede their item's final record."""
    categorised_df = events_with_final_category(spark, data_dir)
    return _build_split_matrices(categorised_df, ShopTables(spark, data_dir).events)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's category affinity, using categories as of event time."""
    shop = ShopTables(spark, data_dir)
    scored_df = with_scores(shop.events)
    return interests.compute_category_affinity(
        categories.categorise_asof(scored_df, shop.category_rows)
    )


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, add-to-cart and purchase conversion funnel for each category."""
    shop = ShopTables(spark, data_dir)
    return interests.compute_conversion_funnel(
        shop.events, categories.get_current_categories(shop.category_rows)
    )


def inferred_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a category for each uncategorised item from its visitors' other interactions."""
    shop = ShopTables(spark, data_dir)
    return interests.infer_categories(
        shop.events, categories.get_current_categories(shop.category_rows)
    )
