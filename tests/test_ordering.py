"""Row indexing, splitting and summing must be independent of row order and partitioning."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shelfrank.functions.numeric import stable_sum
from shelfrank.operators.ordering import add_row_index, top_k_per_group
from shelfrank.operators.splitting import with_periods, with_train_flag
from tests.comparison import make_df, collect_sorted

SORTED_SCHEMA = "ts_ms bigint, visitorid bigint, itemid bigint, event string"


def test_duplicate_rows_get_consecutive_indices(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, 50, id % 101) AS value"
    )
    indexed_rows = collect_sorted(add_row_index(df, [desc("value")], "place"))
    assert indexed_rows == list(
        enumerate(sorted((v for (v,) in df.collect()), reverse=True))
    )


def test_top_k_is_correct_above_window_group_limit_threshold(spark, configure):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    df = spark.range(100, numPartitions=5).selectExpr("id % 2 AS side", "id")
    expected = [(side, 98 + side - 2 * n, n + 1) for side in (0, 1) for n in (2, 1, 0)]
    assert collect_sorted(top_k_per_group(df, ["side"], [desc("id")], 3)) == expected


@pytest.mark.parametrize("on_cluster", [False, True])
def test_split_boundaries_are_exact_with_tied_timestamps_and_duplicates(
    spark, request, on_cluster
):
    if on_cluster:
        request.getfixturevalue("tiny_limits")
    rng = random.Random(1)
    events = [
        (rng.choice([1, 2, 2, 9]), rng.randrange(2), 5, rng.choice("ｚ😀"))
        for _ in range(60)
    ]
    events += [(2, 1, 5, "😀")] * 40
    split_pcts = [0, 13, 50, 55, 100]
    expected = [
        (*row, sum(index >= pct for pct in split_pcts))
        for index, row in enumerate(sorted(events))
    ]
    periods_df = with_periods(
        make_df(spark, events, SORTED_SCHEMA), [pct / 100 for pct in split_pcts]
    )
    assert Counter(collect_sorted(periods_df)) == Counter(expected)


@pytest.mark.parametrize(
    ("rows", "gap_ms", "ratio", "train"),
    [
        (90, 1, 0.7, 63),
        (1, 1, 0.95, 0),
        (200_003, 999, 0.95, 190_002),
        (200_003, 10**13, 0.2, 40_000),
    ],
)
def test_train_size_is_exact_fraction_rounded_down(spark, rows, gap_ms, ratio, train):
    events_df = spark.range(rows, numPartitions=9).selectExpr(
        f"id * 7919 % {rows} AS visitorid",
        f"(visitorid - {rows // 2}) * {gap_ms} AS ts_ms",
        "1L AS itemid",
        "'view' AS event",
    )
    flagged_df = with_train_flag(events_df, ratio)
    assert flagged_df.filter(f"in_train = (visitorid < {train})").count() == rows


def test_rejects_train_ratio_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        with_train_flag(make_df(spark, [], SORTED_SCHEMA), 95)


def test_stable_sum_is_order_independent(spark):
    rng = random.Random(2)
    terms = [rng.uniform(1, 10) ** 6 for _ in range(40)]
    rows = [
        (group, term) for group in range(30) for term in rng.sample(terms, len(terms))
    ]
    grouped = make_df(spark, rows, "g int, term double").groupBy("g")
    _, builtin_sums, stable_sums = zip(
        *grouped.agg(F.sum("term"), stable_sum("term")).collect()
    )
    assert len(set(builtin_sums)) > 1
    assert list(set(stable_sums)) == [pytest.approx(sum(terms), rel=1e-15)]
