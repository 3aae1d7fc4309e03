"""Input loading and preprocessing shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import categories
from shelfrank.operators.cleaning import EVENT_COLUMNS, TimeRange, clean_events
from shelfrank.operators.splitting import Holdout, with_train_flag
from shelfrank.operators.weighting import compute_event_weights
from shelfrank.sources.readers import read_events, read_item_properties


def load_events(
    spark: SparkSession, path: str, excluded: TimeRange | None
) -> DataFrame:
    """Read and clean an event log, dropping the transaction id column."""
    return clean_events(read_events(spark, path), excluded).select(EVENT_COLUMNS)


def load_holdout(
    spark: SparkSession, path: str, split_ratio: float, excluded: TimeRange | None
) -> Holdout:
    """Weight events by rarity and aggregate them into train and test matrices."""
    events_df = load_events(spark, path, excluded)
    return Holdout.weighted(
        with_train_flag(events_df, split_ratio), compute_event_weights(events_df)
    )


def load_category_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the category rows of a property change log."""
    return categories.category_rows(read_item_properties(spark, path))


def get_categories_at_train_end(changes_df: DataFrame, holdout: Holdout) -> DataFrame:
    """Return each item's category as of the end of the training period, to avoid data leakage."""
    return categories.get_current_categories(
        categories.filter_known_until(changes_df, holdout.train_end)
    )
