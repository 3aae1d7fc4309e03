"""Change detection for idempotent ingestion of incremental deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

PROPERTY_TIMES_SCHEMA = "itemid bigint, property string, ts_ms bigint"
PROPERTY_SNAPSHOT_SCHEMA = (
    "itemid bigint, property string, prop_value string, ts_ms bigint, versions bigint"
)

_PROPERTY_KEY = ["itemid", "property"]
_LATEST_VALUE_SQL = "max(struct(ts_ms, prop_value)) AS newest"


def filter_to_delivery_range(
    incoming: DataFrame, stored: DataFrame, column: str
) -> DataFrame:
    """Keep stored rows whose ``column`` is within the min/max range of the incoming rows.

    The scan skips files outside that range, so a delivery with later timestamps or higher ids than
    previous ones reads only a small part of a large table.
    """
    min_value, max_value = (
        incoming.agg(agg_fn(column)).scalar() for agg_fn in (F.min, F.max)
    )
    return stored.filter(col(column).between(min_value, max_value))


def find_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not yet stored; all must have a ``ts_ms``.

    The comparison is null-safe. It uses an aggregation instead of an anti-join so that heavily
    duplicated rows on either side are combined before the shuffle.
    """
    existing = filter_to_delivery_range(incoming, stored, "ts_ms").select(
        *incoming.columns, lit(True)
    )
    combined = incoming.withColumn("held", lit(False)).union(existing)
    flagged = combined.groupBy(incoming.columns).agg(bool_or("held").alias("held"))
    return flagged.filter("NOT held").drop("held")


def merge_snapshots(rows: DataFrame) -> DataFrame:
    """Keep the latest value per item and property, breaking ties by the greatest value."""
    merged = rows.groupBy(_PROPERTY_KEY).agg(
        expr(_LATEST_VALUE_SQL), expr("max(versions) AS versions")
    )
    return merged.select(*_PROPERTY_KEY, "newest.*", "versions")


def compute_snapshot_changes(incoming: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return snapshot rows for the incoming properties, given all their distinct ``timestamps``."""
    latest_values = incoming.groupBy(_PROPERTY_KEY).agg(expr(_LATEST_VALUE_SQL))
    version_counts = timestamps.groupBy(_PROPERTY_KEY).agg(count("*").alias("versions"))
    return latest_values.join(version_counts, _PROPERTY_KEY).select(
        *_PROPERTY_KEY, "newest.*", "versions"
    )
