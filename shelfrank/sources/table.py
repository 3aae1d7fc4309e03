"""Parquet tables updated through incremental commits instead of full rewrites."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from shelfrank.operators.joins import join_dimension
from shelfrank.sources.folder import Folder

COMMIT_NO = "commit_no"
_COMPACTED = "compacted"

MergeFn = Callable[[DataFrame], DataFrame]


def merge_latest(*keys: str) -> MergeFn:
    """Return an upsert merge function that keeps the most recently committed row per key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in rows.columns if name not in (*keys, COMMIT_NO)
        ]
        latest_values = max_by(struct(*value_columns), COMMIT_NO).alias("newest")
        return rows.groupBy(*keys).agg(latest_values).select(*keys, "newest.*")

    return merge


def merge_sum(*keys: str) -> MergeFn:
    """Return a merge function that sums each value column per key across commits."""

    def merge(rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in rows.columns if name not in (*keys, COMMIT_NO)
        ]
        return rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )

    return merge


def merge_equal_rows(rows: DataFrame) -> DataFrame:
    """Merge commits by deduplicating identical rows."""
    return rows.drop(COMMIT_NO).distinct()


class _Commit(NamedTuple):
    number: int
    label: str
    path: str


@dataclass(frozen=True)
class Table:
    """A folder of numbered, atomic commits, such as ``00000003-batch-2``.

    Without ``merge`` the table is append-only. With it, commits are merge-on-read upserts:
    ``merge`` reduces them to one row per key, so a commit only has to write its own rows.
    After ``compact_after`` commits, the merged table or the newly appended rows are compacted
    into one commit, which readers use instead. Concurrent writers are not supported.
    """

    folder: Folder
    schema: str
    merge: MergeFn | None = None
    compact_after: int = 32

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return StructType.fromDDL(self.schema).names

    def _commits(self) -> list[_Commit]:
        parts = ((name, *name.split("-", 1)) for name in self.folder.names())
        return [
            _Commit(int(commit_no), label, (self.folder / name).path)
            for name, commit_no, label in parts
        ]

    @staticmethod
    def _recent(commits: list[_Commit]) -> list[_Commit]:
        """Return the commits since the last compaction."""
        return list(
            takewhile(lambda commit: commit.label != _COMPACTED, reversed(commits))
        )

    def _live(self, commits: list[_Commit]) -> list[_Commit]:
        compacted = [commit for commit in commits if commit.label == _COMPACTED]
        return (compacted[-1:] if self.merge else compacted) + self._recent(commits)

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{self.schema}, {COMMIT_NO} int")
        rows = reader.parquet(*(commit.path for commit in commits))
        # An explicit limit lets the optimiser drop joins with a table that is still empty.
        return rows if commits else rows.limit(0)

    def _append(self, rows: DataFrame, commit_no: int, label: str) -> None:
        commit_df = rows.to(StructType.fromDDL(self.schema)).withColumn(
            COMMIT_NO, lit(commit_no)
        )
        (self.folder / f"{commit_no:08d}-{label}").publish(commit_df.write.parquet)

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self._commits())

    def read(
        self, before: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the one preceding the commit labelled ``before``.

        If given, ``keys`` holds values of some key columns and filters the rows before merging.
        """
        live_commits = self._live(
            list(takewhile(lambda commit: commit.label != before, self._commits()))
        )
        rows = self._scan(live_commits)
        if keys is not None:
            rows = join_dimension(rows, keys, keys.columns, "left_semi")
        if self.merge and len(live_commits) > 1:
            rows = self.merge(rows)
        return rows.select(*self.columns)

    def read_commit(self, label: str) -> DataFrame:
        """Return the rows that were committed under this label."""
        commits = [commit for commit in self._commits() if commit.label == label]
        return self._scan(commits).drop(COMMIT_NO)

    def commit(self, rows: DataFrame, label: str = "rows") -> None:
        """Append or upsert ``rows``. For an upsert, keys must be unique within ``rows``."""
        if label == _COMPACTED or not label.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"{label!r} is reserved or not made of letters, digits, - and _"
            )
        commits = self._commits()
        commit_no = commits[-1].number + 1 if commits else 1
        self._append(rows, commit_no, label)
        if self.merge and len(self._live(commits)) >= self.compact_after:
            self._append(self.read(), commit_no + 1, _COMPACTED)
        elif len(self._recent(commits)) >= self.compact_after:
            appended_df = self._scan(self._recent(self._commits())).hint("rebalance")
            self._append(appended_df, commit_no + 1, _COMPACTED)

    def commit_once(self, label: str, build_fn: Callable[[], DataFrame]) -> None:
        """Commit the result of ``build_fn`` idempotently, skipping it if the label exists."""
        if not self.has(label):
            self.commit(build_fn(), label)
