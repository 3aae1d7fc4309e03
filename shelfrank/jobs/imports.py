"""Bulk import of a shop's full data export."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.operators.profiles import compute_column_stats
from shelfrank.sources import readers
from shelfrank.sources.folder import Folder
from shelfrank.sources.run import open_run

_TARGET_ROWS_SCHEMA = f"{readers.TARGET_VISITORS_SCHEMA}, campaign string"


def import_shop(
    spark: SparkSession,
    events: str,
    properties: str,
    targets: str,
    lists: str,
    output: str,
) -> DataFrame:
    """Validate a shop's four files, load them into typed tables and profile every column.

    The tables are published atomically under ``tables``, where the built-in queries can read them.
    No rows are dropped. A missing column or a malformed number fails the import without leaving
    partial output, so it can be rerun once the file is fixed.
    """
    source_dfs = {
        "visitor_events": readers.read_table(
            spark, events, readers.EVENTS_SCHEMA, free_text=True
        ),
        "item_properties": readers.read_table(
            spark, properties, readers.ITEM_PROPERTIES_SCHEMA, free_text=True
        ),
        "target_visitors": readers.read_table(
            spark, targets, _TARGET_ROWS_SCHEMA, free_text=True
        ),
        "served_lists": readers.read_list_columns(spark, lists),
    }
    tables_dir = Folder(spark, output) / "tables"

    def open_import_run(path: str) -> None:
        open_run(spark, path, [events, properties, targets, lists], job="import")

    def write_tables(staging_path: str) -> None:
        open_import_run(staging_path)
        for name, df in source_dfs.items():
            df.write.parquet(f"{staging_path}/{name}.parquet")

    def profile_table(name: str) -> DataFrame:
        df = spark.read.schema(source_dfs[name].schema).parquet(
            f"{tables_dir.path}/{name}.parquet"
        )
        return compute_column_stats(df).select(lit(name).alias("table_name"), "*")

    if not tables_dir.exists():
        tables_dir.publish(write_tables)
    open_import_run(tables_dir.path)
    return reduce(DataFrame.union, map(profile_table, source_dfs))
