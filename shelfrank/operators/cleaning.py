"""Cleaning and deduplication of the raw event log for model training."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shelfrank.operators.ordering import add_row_index

EVENT_COLUMNS = ["ts_ms", "visitorid", "event", "itemid"]
# The log has no inherent order, so the remaining columns break timestamp ties.
EVENT_ORDER = ["ts_ms", "visitorid", "itemid", "event"]


@dataclass(frozen=True)
class TimeRange:
    """An inclusive time range in epoch milliseconds."""

    first_ms: int
    last_ms: int

    @classmethod
    def between_midnights(cls, first: date, last: date, zone: str = "UTC") -> TimeRange:
        """Return the range from the start of ``first`` to the start of ``last`` in a time zone."""
        midnights = (
            datetime.combine(day, time.min, ZoneInfo(zone)) for day in (first, last)
        )
        return cls(*(int(midnight.timestamp()) * 1000 for midnight in midnights))

    def covers(self, column: str = "ts_ms") -> Column:
        """Return a predicate that checks whether ``column`` is within the range."""
        return expr(f"{column} BETWEEN {self.first_ms} AND {self.last_ms}")


# The month that the shop excludes from all modelling.
WITHHELD_RANGE = TimeRange.between_midnights(date(2015, 9, 1), date(2015, 10, 1))


def is_complete() -> Column:
    """Return a predicate requiring a non-null timestamp, visitor, event type and item."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in EVENT_COLUMNS))


def clean_events(
    events: DataFrame, excluded: TimeRange | None = WITHHELD_RANGE
) -> DataFrame:
    """Drop incomplete events and those in ``excluded``, keeping duplicates and all columns."""
    complete = events.filter(is_complete())
    return complete.filter(~excluded.covers()) if excluded else complete


def with_chronological_index(events: DataFrame) -> DataFrame:
    """Add a zero-based ``row_index`` in chronological order."""
    return add_row_index(events.select(EVENT_COLUMNS), EVENT_ORDER, "row_index")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Select ``EVENT_COLUMNS`` and drop duplicate events."""
    return events.select(EVENT_COLUMNS).distinct()


def merge_duplicate_events(events: DataFrame) -> DataFrame:
    """Merge duplicate events, counting their ``copies`` and keeping the highest transaction id."""
    return events.groupBy(EVENT_COLUMNS).agg(
        F.max("transactionid").alias("transactionid"), count("*").alias("copies")
    )


def distinct_visitors(df: DataFrame) -> DataFrame:
    """Return the distinct non-null visitor ids."""
    return df.select("visitorid").filter("visitorid IS NOT NULL").distinct()


def distinct_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct visitor-item pairs."""
    return events.select("visitorid", "itemid").distinct()
