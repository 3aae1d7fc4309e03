"""Intermediate tables, kept in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import configured
from shelfrank.sources.folder import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    root = get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        temp_folder = TemporaryFolder(Folder(spark, root), "shelfrank")
        temp_folder.remove_on_exit()
        _application_folders[cache_key] = temp_folder.path
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, deleted when the active scope or else the application ends."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams don't accumulate them."""
    temp_folder = TemporaryFolder(
        Folder(spark, _get_application_folder(spark)), "scope"
    )
    token = _scoped_folder.set(temp_folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        temp_folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into a scratch table and return that table.

    This truncates the lineage. Unlike a checkpoint, the table has a known size for join planning
    and supports column pruning.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_totals(
    frame: DataFrame, *agg_exprs: str, keep: str = "true"
) -> tuple[DataFrame, list]:
    """Materialize the rows matching the ``keep`` predicate and aggregate all rows in one pass.

    ``agg_exprs`` are SQL aggregate expressions. Each yields 0 for empty input.
    """
    observation = Observation()
    observed_df = frame.observe(
        observation, *(F.expr(expr).alias(expr) for expr in agg_exprs)
    )
    materialized_df = materialize(observed_df.filter(keep))
    return materialized_df, [observation.get[expr] or 0 for expr in agg_exprs]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes shuffle files after each action."""
    return configured(spark, _SHUFFLE_CLEANUP_CONF)


def materialize_and_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate data.

    Shuffle files are deleted after each step, and scratch tables once the result is written.
    Peak shuffle disk usage is therefore that of the largest step, not the sum of all steps.
    """
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark), shuffle_cleanup(spark):
        result_df = build_fn()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
