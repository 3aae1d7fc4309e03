"""Query plans must allow skew join optimization and avoid reading or shuffling unneeded data."""

import pytest

from shelfrank.operators import interests
from shelfrank.operators.joins import collect_if_small, join_dimension
from shelfrank.plans import events
from tests.comparison import make_df, collect_sorted


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def lopsided(spark, configure):
    """Disable auto-broadcast, lower the skew thresholds and return a fact table with one hot key."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 5 = 0, id, 7) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_two_aggregations(lopsided, capsys, how):
    dimension_df = (
        lopsided.groupBy("key").count().filter("key * count % 2 = 1 OR count > 1")
    )
    totals_df = join_dimension(lopsided, dimension_df, "key", how).groupBy("key").sum()
    totals_df.collect()
    assert "skew=true" in get_query_plan(totals_df, capsys)


def test_skew_join_applies_to_consecutive_joins(spark, lopsided, capsys):
    joined_df = lopsided
    for name in ("first", "second"):
        joined_df = join_dimension(
            joined_df, spark.range(500).selectExpr("id key", f"'{name}' {name}"), "key"
        )
    joined_df.collect()
    joined_df.explain()
    assert capsys.readouterr().out.count("skew=true") == 2


def test_collect_if_small_returns_none_above_row_limit(spark):
    assert collect_if_small(spark.range(10), 10).num_rows == 10
    assert collect_if_small(spark.range(11), 10) is None


def test_per_visitor_limit_is_applied_before_shuffle(spark, sample_shop, capsys):
    plan = get_query_plan(events.favourite_items(spark, sample_shop), capsys)
    assert "row_number(), 10, Partial" in plan


def test_event_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_shop, capsys
):
    plan = get_query_plan(events.interaction_matrix(spark, sample_shop), capsys)
    assert "Or(LessThan(ts_ms,1441065600000),GreaterThan(ts_ms,1443657600000))" in plan
    assert "transactionid" not in plan


def test_category_inference_avoids_row_explosion_for_crawlers(spark, monkeypatch):
    vote_dfs = []
    original_count_votes = interests._count_votes

    def count_votes_spy(*args):
        vote_dfs.append(original_count_votes(*args))
        return vote_dfs[-1]

    monkeypatch.setattr(interests, "_count_votes", count_votes_spy)
    categories_df = make_df(
        spark, [(n, f"c{n:03}") for n in range(300)], "itemid bigint, category string"
    )
    interactions = [(1, item) for item in range(600)] + [
        (2, 5),
        (2, 300),
        (3, 300),
        (3, 600),
    ]
    events_df = make_df(spark, interactions, "visitorid bigint, itemid bigint")
    assert collect_sorted(interests.infer_categories(events_df, categories_df)) == [
        (300, "c005", 2, 2),
        *((item, "c299", 1, 1) for item in range(301, 600)),
        (600, "unknown", 0, 0),
    ]
    assert vote_dfs[0].count() == 1
