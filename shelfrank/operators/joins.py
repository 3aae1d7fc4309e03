"""Skew-tolerant joins and partitioning, and the size check that precedes every broadcast."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from shelfrank.sources.scratch import materialize


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
    from a shuffle and no later step relies on the join's partitioning. An adjacent aggregate or
    join on the same key silently disables this. Adding a hash of the key, salted per dimension,
    to the join condition forces dedicated shuffles, so a hot key is always split.
    A small dimension is still broadcast once Spark knows its size.

    ``how`` is inner or one of the left joins, and ``condition`` is an extra SQL join predicate.
    The result has the columns of ``fact_df``, followed by the non-key columns of ``dim_df``.
    Prefer a left join for exploded facts: Spark underestimates their size and might broadcast them.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_{key}" for key in join_keys}
    predicates = [f"{key} = {alias}" for key, alias in aliases.items()]
    salt = dim_df.semanticHash()
    hash_exprs = (
        f"hash({salt}, {', '.join(cols)})" for cols in (join_keys, aliases.values())
    )
    predicates += [" = ".join(hash_exprs), f"({condition})"]
    joined_df = fact_df.join(
        dim_df.withColumnsRenamed(aliases), expr(" AND ".join(predicates)), how
    )
    return joined_df.drop(*aliases.values())


def with_membership_flag(
    fact_df: DataFrame, members_df: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``members_df``."""
    flags_df = members_df.select(on).distinct().withColumn(flag_col, lit(True))
    return join_dimension(fact_df, flags_df, on, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def with_hot_key_count(
    fact_df: DataFrame, key: str, threshold: int, count_col: str
) -> DataFrame:
    """Add ``count_col`` with the key's row count if it exceeds ``threshold``, otherwise null."""
    counts_df = fact_df.groupBy(key).agg(count("*").alias(count_col))
    # Materialize the hot keys, or Spark shuffles the whole fact table before seeing how few there are.
    return join_dimension(
        fact_df, materialize(counts_df.filter(col(count_col) > threshold)), key, "left"
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that are compute-heavy relative to their input size.

    AQE sizes partitions by bytes and would run such a stage in a single task.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_across_cluster(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across the whole cluster before an expensive stage."""
    # The explicit hash keeps Spark from reusing, and then coalescing, a shuffle on the same keys.
    return df.repartition(get_parallelism(df.sparkSession), xxhash64(*keys))


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` to the driver if it has at most ``max_rows`` rows; otherwise return None.

    Callers must provide a distributed fallback for the None case.
    """
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None
