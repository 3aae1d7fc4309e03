"""Write file streams to tables with exactly-once semantics.

Spark logs a batch's files before processing it, and replays the same files under the same batch ID
after a restart. Every table commit is atomic and labelled with that ID, so a replay skips
completed commits and writes only the missing ones.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import readers
from shelfrank.sources.folder import Folder
from shelfrank.sources.run import open_run
from shelfrank.sources.scratch import scratch_scope


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options for a file stream."""

    files_per_batch: int = 1000
    # Trigger interval. With 0, the job processes all available files and then stops.
    poll_seconds: int = 0


def _to_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since the file source requires a folder or a glob."""
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}" if Folder(spark, path).is_file() else path


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, options: Pace
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with a declared schema.

    If files already exist, they are checked for the declared columns.
    """
    try:
        read_schema = readers.resolve_schema(
            path, spark.read.parquet(path).columns, schema
        )
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        read_schema = schema
    reader = spark.readStream.schema(read_schema).option(
        "maxFilesPerTrigger", options.files_per_batch
    )
    return reader.parquet(_to_source_path(spark, path)).withColumnsRenamed(
        readers.CSV_ALIASES
    )


def read_line_stream(spark: SparkSession, path: str, options: Pace) -> DataFrame:
    """Stream raw ``.csv`` files, or tables of their lines, for ``readers.with_line_numbers``.

    To watch a folder that may still be empty for CSV files, pass the glob ``folder/*.csv``.
    """
    if not any(map(readers.is_csv, [path, *Folder(spark, path).names()])):
        return read_parquet_stream(spark, path, readers.EVENT_LINES_SCHEMA, options)
    reader = spark.readStream.option("maxFilesPerTrigger", options.files_per_batch)
    return readers.with_file_position(
        reader.text(_to_source_path(spark, path), lineSep="\n")
    )


def run_foreach_batch(
    stream_df: DataFrame,
    output: Folder,
    options: Pace,
    process_batch: Callable[[DataFrame, str], None],
    **settings,
) -> None:
    """Call ``process_batch`` with each batch and its commit label, resuming from the checkpoint.

    ``settings`` identify the job and everything its tables depend on. Raises ``FileExistsError``
    if ``output`` was created with different settings or has lost its checkpoint. Without the
    checkpoint, batch IDs would restart and new batches would be skipped as already committed.
    """
    open_run(output.spark, output.path, [], **settings)
    saved_metadata = output / "_stream.json"
    checkpoint_metadata = output / "checkpoint" / "metadata"
    if saved_metadata.exists() and not (
        checkpoint_metadata.exists()
        and checkpoint_metadata.read_text() == saved_metadata.read_text()
    ):
        raise FileExistsError(
            f"The checkpoint that belongs to the tables in {output.path} is gone. "
            "Restore it or choose a new output folder."
        )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not saved_metadata.exists():
            saved_metadata.publish_text(checkpoint_metadata.read_text())
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, f"batch-{batch_id}")

    writer = stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)
    if options.poll_seconds:
        writer = writer.trigger(processingTime=f"{options.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start(checkpointLocation=(output / "checkpoint").path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
