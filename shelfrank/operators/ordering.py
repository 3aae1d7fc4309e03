"""Row numbering and ranking without shuffling a whole table or group to a single task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfrank.sources.scratch import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def add_row_index(
    df: DataFrame, order_by: Sequence[str | Column], index_col: str
) -> DataFrame:
    """Add ``index_col``, a contiguous zero-based row index in the given sort order.

    Rows are range-partitioned, sorted and numbered within each partition. Partition sizes then
    give the global offsets. The source partition ID is the last range key, so even a large
    number of duplicate rows is spread over many partitions.
    """
    partitioned_df = materialize(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .drop("_source")
        .withColumns(
            {"_range": spark_partition_id(), index_col: monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of table size.
    partition_stats = partitioned_df.groupBy("_range").agg(
        count("*").alias("size"), F.min(index_col).alias("first")
    )
    partition_stats = partition_stats.toArrow().sort_by("_range")
    sizes = partition_stats["size"].to_numpy()
    offsets = np.cumsum(sizes) - sizes - partition_stats["first"].to_numpy()
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_range": partition_stats["_range"], "_shift": offsets})
    )
    joined_df = partitioned_df.join(broadcast(offsets_df), "_range")
    return joined_df.selectExpr(f"{index_col} + _shift AS {index_col}", *df.columns)


def build_id_index(df: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Map the distinct values of ``id_col`` to 0, 1, 2, ... in ascending order."""
    return add_row_index(df.select(id_col).distinct(), [id_col], index_col)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Keep the top ``k`` rows of each group and add a one-based ``rank``.

    Spark applies the window group limit in every task before the shuffle, which truncates skewed
    groups early. It does so only up to a threshold, so a larger ``k`` gets an explicit
    per-partition pass first.
    """

    def rank_and_limit(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(f"rank <= {k}")

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        with_partition_id_df = df.withColumn("_source", spark_partition_id())
        df = rank_and_limit(with_partition_id_df, [*group_by, "_source"]).drop(
            "_source"
        )
    return rank_and_limit(df, group_by)


def top_k_items(scores_df: DataFrame, k: int) -> DataFrame:
    """Rank each visitor's top ``k`` items by descending ``score``, breaking ties by lowest ID."""
    ranked_df = top_k_per_group(scores_df, ["visitorid"], [desc("score"), "itemid"], k)
    extra_cols = [
        name
        for name in scores_df.columns
        if name not in ("visitorid", "itemid", "score")
    ]
    return ranked_df.select("visitorid", "rank", "itemid", *extra_cols, "score")
