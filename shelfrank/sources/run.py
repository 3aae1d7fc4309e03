"""Output folders for batch job runs that can resume after a restart."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.folder import Folder


def open_run(
    spark: SparkSession, path: str, inputs: Sequence[str], **settings
) -> Folder:
    """Initialize ``path`` for a run with these inputs and settings, or reopen it on restart.

    A restart reuses every completed table. That is only safe if nothing has changed, so a
    manifest with different inputs or settings raises ``FileExistsError``.
    """
    run_config = {
        "inputs": [Folder(spark, source).fingerprint() for source in inputs],
        **settings,
    }
    expected_json = json.dumps(run_config, default=repr, indent=2, sort_keys=True)
    run_folder = Folder(spark, path)
    manifest = run_folder / "_run.json"
    if not manifest.exists():
        manifest.publish_text(expected_json)
    elif manifest.read_text() != expected_json:
        raise FileExistsError(
            f"{path} holds a run with other inputs or settings (see {manifest.path}). "
            "Choose a new output folder."
        )
    return run_folder


def load_or_build_table(folder: Folder, build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Return the Parquet table in ``folder``, building it first if it does not exist."""
    if folder.exists():
        return folder.spark.read.parquet(folder.path)
    return folder.publish_table(build_fn())


def write_csv_if_missing(folder: Folder, build_fn: Callable[[], DataFrame]) -> None:
    """Write CSV files with headers to ``folder``, unless it already exists."""
    if not folder.exists():
        folder.publish(build_fn().write.options(header=True, escape='"').csv)
