"""Exact chronological splits of the event log by row position.

To avoid a global sort, a histogram narrows each split point to a short time range and only that
range is sorted. The boundary event found there lets the split be applied as an ordinary filter.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, struct

from shelfrank.operators.cleaning import EVENT_ORDER, TimeRange, distinct_pairs
from shelfrank.operators.joins import (
    collect_if_small,
    join_dimension,
    with_membership_flag,
)
from shelfrank.operators.ordering import add_row_index
from shelfrank.operators.weighting import aggregate_pair_scores, with_scores
from shelfrank.sources.scratch import materialize

TRAIN_RATIO = 0.95
EVALUATION_RATIO = 0.8

# Histogram bins are 2^22 ms (70 minutes) wide. Widely scattered timestamps fall back to wider
# bins; the largest width yields at most 16,384 bins.
_BIN_BITS = (22, 36, 50)
_MAX_BINS = 100_000
# Time ranges with more distinct events than this are sorted on the cluster, not the driver.
MAX_FETCHED_EVENTS = 20_000


@dataclass(frozen=True)
class _SplitPoint:
    """The first event after a split, at ``position``; its duplicates start at ``first_copy``."""

    position: int
    event: tuple
    first_copy: int

    def _literal(self) -> Column:
        return struct(
            *(lit(value).alias(name) for name, value in zip(EVENT_ORDER, self.event))
        )

    def is_copy(self) -> Column:
        return (col("ts_ms") == self.event[0]) & (
            struct(*EVENT_ORDER) == self._literal()
        )

    def is_passed(self) -> Column:
        return (col("ts_ms") >= self.event[0]) & (
            struct(*EVENT_ORDER) >= self._literal()
        )


class _SplitRange(NamedTuple):
    """The time range (``stretch``) containing row ``position``, preceded by ``earlier`` events."""

    position: int
    stretch: TimeRange
    earlier: int


def _find_split_ranges(
    events_df: DataFrame, ratios: Sequence[float]
) -> list[_SplitRange]:
    """Find the histogram bin containing each split point, skipping splits past the last event."""
    for bits in _BIN_BITS:
        counts_df = events_df.groupBy(shiftright("ts_ms", bits).alias("bin")).count()
        if (histogram := collect_if_small(counts_df, _MAX_BINS)) is not None:
            break
    bins, sizes = (column.to_numpy() for column in histogram.sort_by("bin").columns)
    total, split_ranges = int(sizes.sum()), []
    for ratio in ratios:
        # Use Fraction for exactness: 0.7 of 90 rows is 63, but a float would round down to 62.
        position = math.floor(total * Fraction(str(ratio)))
        if position < total:
            bin_index, offset = _locate_position(sizes, position)
            first_ms = int(bins[bin_index]) << bits
            time_range = TimeRange(first_ms, first_ms + 2**bits - 1)
            split_ranges.append(_SplitRange(position, time_range, offset))
    return split_ranges


def _locate_position(sizes: np.ndarray, position: int) -> tuple[int, int]:
    """Given consecutive group sizes, return the index and start offset of the group at ``position``."""
    index = int(np.searchsorted(np.cumsum(sizes), position, side="right"))
    return index, int(sizes[:index].sum())


def _find_split_in_small_range(
    event_counts: pa.Table, split_range: _SplitRange
) -> _SplitPoint:
    candidates = event_counts.filter(pc.field("ts_ms") >= split_range.stretch.first_ms)
    sorted_events = candidates.sort_by([(name, "ascending") for name in EVENT_ORDER])
    index, offset = _locate_position(
        sorted_events["count"].to_numpy(), split_range.position - split_range.earlier
    )
    event = tuple(sorted_events[name][index].as_py() for name in EVENT_ORDER)
    return _SplitPoint(split_range.position, event, split_range.earlier + offset)


def _find_split_in_large_range(
    events_df: DataFrame, split_range: _SplitRange
) -> _SplitPoint:
    indexed_df = add_row_index(
        events_df.filter(split_range.stretch.covers()), EVENT_ORDER, "place"
    )
    boundary_df = indexed_df.filter(
        col("place") == split_range.position - split_range.earlier
    ).drop("place")
    duplicates_df = join_dimension(indexed_df, boundary_df, EVENT_ORDER, "left_semi")
    *event, offset = duplicates_df.groupBy(EVENT_ORDER).min("place").first()
    return _SplitPoint(split_range.position, tuple(event), split_range.earlier + offset)


def _find_split_points(
    events_df: DataFrame, ratios: Sequence[float]
) -> list[_SplitPoint]:
    if not all(0 <= ratio <= 1 for ratio in ratios):
        raise ValueError(f"Expected split ratios between 0 and 1, not {list(ratios)}")
    split_ranges = _find_split_ranges(events_df, ratios)
    if not split_ranges:
        return []
    in_split_range = reduce(
        or_, (split_range.stretch.covers() for split_range in split_ranges)
    )
    candidates_df = events_df.filter(in_split_range).select(EVENT_ORDER)
    event_counts = collect_if_small(
        candidates_df.groupBy(EVENT_ORDER).count(), MAX_FETCHED_EVENTS
    )
    if event_counts is None:
        return [
            _find_split_in_large_range(candidates_df, split_range)
            for split_range in split_ranges
        ]
    return [
        _find_split_in_small_range(event_counts, split_range)
        for split_range in split_ranges
    ]


def _count_true(conditions: list[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))


def with_periods(events_df: DataFrame, ratios: Sequence[float]) -> DataFrame:
    """Split clean events at each ratio of the rows (rounded down) and add a zero-based ``period``."""
    splits = _find_split_points(events_df, ratios)
    labelled_df = events_df.withColumn(
        "period", _count_true([split.is_passed() for split in splits])
    )
    # A filter cannot separate identical rows, so index the duplicates that span a split point.
    for split in {
        split.event: split for split in splits if split.first_copy < split.position
    }.values():
        duplicates_df = add_row_index(
            events_df.filter(split.is_copy()), events_df.columns, "copy_no"
        )
        after_split_flags = [
            col("copy_no") >= other.position - split.first_copy for other in splits
        ]
        duplicates_df = duplicates_df.withColumn(
            "period", _count_true(after_split_flags)
        ).drop("copy_no")
        labelled_df = labelled_df.filter(~split.is_copy()).unionByName(duplicates_df)
    return labelled_df


def with_train_flag(events_df: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Add ``in_train``, which is true for the earliest ``ratio`` of the clean events."""
    return with_periods(events_df, [ratio]).selectExpr(
        *events_df.columns, "period = 0 AS in_train"
    )


def train_end(flagged_df: DataFrame) -> Column:
    """Return the last training event's timestamp as a scalar subquery, null if there is none."""
    return flagged_df.filter("in_train").agg(F.max("ts_ms")).scalar()


def drop_cold_start(held_out_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Keep rows whose visitor and item both appear in ``train_df``, not necessarily as a pair."""
    for key in ("visitorid", "itemid"):
        held_out_df = join_dimension(
            held_out_df, train_df.select(key).distinct(), key, "left_semi"
        )
    return held_out_df


def get_held_out_pairs(flagged_df: DataFrame) -> DataFrame:
    """Return the distinct held-out visitor-item pairs, excluding cold-start visitors and items."""
    return drop_cold_start(
        distinct_pairs(flagged_df.filter("NOT in_train")), flagged_df.filter("in_train")
    )


def with_split_labels(flagged_df: DataFrame) -> DataFrame:
    """Replace ``in_train`` with ``side``: train, test, cold_visitor, cold_item or cold_both."""
    columns = flagged_df.drop("in_train").columns
    train_df = flagged_df.filter("in_train")
    held_out_df = with_membership_flag(
        flagged_df.filter("NOT in_train"), train_df, "visitorid", "warm_visitor"
    )
    held_out_df = with_membership_flag(held_out_df, train_df, "itemid", "warm_item")
    label_expr = """CASE WHEN warm_visitor AND warm_item THEN 'test' WHEN warm_item THEN 'cold_visitor'
                   WHEN warm_visitor THEN 'cold_item' ELSE 'cold_both' END AS side"""
    return train_df.selectExpr(*columns, "'train' AS side").union(
        held_out_df.selectExpr(*columns, label_expr)
    )


@dataclass(frozen=True)
class Holdout:
    """Events flagged with ``in_train`` and their visitor-item pairs per split; a pair may be in both."""

    events: DataFrame
    pairs: DataFrame

    @classmethod
    def counted(cls, flagged_df: DataFrame) -> Self:
        """Build a holdout with an ``events`` count per pair and split."""
        grouped = flagged_df.groupBy("in_train", "visitorid", "itemid")
        return cls(flagged_df, materialize(grouped.agg(count("*").alias("events"))))

    @classmethod
    def weighted(cls, flagged_df: DataFrame, weights_df: DataFrame) -> Self:
        """Build a holdout with an ``events`` count and summed weight (``score``) per pair and split."""
        return cls(
            flagged_df,
            materialize(
                aggregate_pair_scores(
                    with_scores(flagged_df, weights_df), by=("in_train",)
                )
            ),
        )

    @property
    def train_end(self) -> Column:
        """The timestamp of the last training event."""
        return train_end(self.events)

    @property
    def train(self) -> DataFrame:
        """The pairs in the training set."""
        return self.pairs.filter("in_train").drop("in_train")

    @property
    def test(self) -> DataFrame:
        """The held-out pairs, excluding cold-start visitors and items."""
        return drop_cold_start(
            self.pairs.filter("NOT in_train").drop("in_train"), self.train
        )

    @property
    def items(self) -> DataFrame:
        """The distinct items across both splits, including cold-start items."""
        return self.pairs.select("itemid").distinct()

    def by_side(self) -> DataFrame:
        """Return the union of train and test with a leading ``side`` column."""
        train_df = self.train.selectExpr("'train' AS side", "*")
        return train_df.unionByName(self.test.selectExpr("'test' AS side", "*"))


def build_rolling_holdouts(
    events_df: DataFrame,
    weights_df: DataFrame,
    train_pcts: Sequence[int],
    test_pct: int,
) -> dict[int, Holdout]:
    """Build an expanding-window fold per training percentage, testing on the next ``test_pct``."""
    split_pcts = sorted({*train_pcts, *(pct + test_pct for pct in train_pcts)})
    periods_df = with_periods(events_df, [pct / 100 for pct in split_pcts])

    def build_fold(pct: int) -> Holdout:
        fold_df = periods_df.filter(f"period <= {split_pcts.index(pct + test_pct)}")
        flagged_df = fold_df.selectExpr(
            *events_df.columns, f"period <= {split_pcts.index(pct)} AS in_train"
        )
        return Holdout.weighted(flagged_df, weights_df)

    return {pct: build_fold(pct) for pct in train_pcts}
