"""Hadoop file system helpers for managing folders and writing output atomically."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@dataclass(frozen=True)
class Folder:
    """A path on any file system that Spark can write to."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder is missing."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        if not fs.exists(hadoop_path):
            return []
        # Fetch all paths from the JVM as one string, since a Py4J call per entry is very slow.
        jvm = self.spark._jvm
        statuses = fs.listStatus(hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def fingerprint(self) -> str:
        """Fingerprint the path or glob by size and modification time, for change detection."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        statuses = list(fs.globStatus(hadoop_path) or [])
        if not statuses:
            raise FileNotFoundError(self.path)
        total_bytes = sum(
            fs.getContentSummary(status.getPath()).getLength() for status in statuses
        )
        last_modified = max(status.getModificationTime() for status in statuses)
        return f"{self.path} ({total_bytes} bytes, modified {last_modified})"

    def rename(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not exist."""
        fs, source_path = _get_fs_and_path(self.spark, self.path)
        _, target_path = _get_fs_and_path(self.spark, target.path)
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise FileExistsError(f"{target.path} has already been written")

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a hidden sibling staging path, then rename it to this path.

        The write is atomic, so an interrupted run never leaves partial output at this path.
        Existing output is never overwritten.
        """
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        parent = Folder(
            self.spark, fs.makeQualified(hadoop_path).getParent().toString()
        )
        staging = TemporaryFolder(parent, ".staging")
        try:
            write_fn(staging.path)
            Folder(self.spark, staging.path).rename(self)
        except Exception:
            staging.remove()
            raise

    def publish_table(self, df: DataFrame) -> DataFrame:
        """Atomically write ``df`` to this path as Parquet and return the written table."""
        self.publish(df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def publish_text(self, text: str) -> None:
        """Atomically write a small text file to this path."""

        def write_text(path: str) -> None:
            fs, hadoop_path = _get_fs_and_path(self.spark, path)
            with closing(fs.create(hadoop_path, False)) as stream:
                stream.write(bytearray(text.encode()))

        self.publish(write_text)

    def read_text(self) -> str:
        """Read the small text file at this path."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()


class TemporaryFolder:
    """A uniquely named temporary path. The library never deletes any other kind of path."""

    def __init__(self, parent: Folder, prefix: str):
        self.path = (parent / f"{prefix}-{uuid.uuid4().hex}").path
        self._system, self._location = _get_fs_and_path(parent.spark, self.path)

    def remove(self) -> None:
        """Delete this path recursively."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
