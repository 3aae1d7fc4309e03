"""Worked examples on a twelve-event log, with expected results computed by hand."""

from datetime import date

import pytest
from shelfrank.operators import baskets, categories, lists, weighting
from shelfrank.operators.cleaning import (
    EVENT_COLUMNS,
    TimeRange,
    clean_events,
    deduplicate_events,
)
from shelfrank.operators.splitting import Holdout, with_train_flag
from shelfrank.sources import readers
from tests.comparison import make_df, collect_sorted

EVENT_ROWS = [
    (7000, 3, "addtocart", 40, None),
    (1000, 1, "view", 10, None),
    (10000, 1, "addtocart", 50, None),
    (3000, 2, "view", 10, None),
    (5000, 2, "transaction", 30, 900),
    (2000, 1, "view", 10, None),
    (4000, 2, "addtocart", 20, None),
    (9000, 4, "view", 10, None),
    (5000, 2, "transaction", 20, 900),
    (6000, 3, "view", 20, None),
    (7000, 3, "addtocart", 40, None),
    (8000, 1, "view", 20, None),
]
PROPERTY_ROWS = [
    (500, 10, "categoryid", "A"),
    (2000, 10, "categoryid", "B"),
    (5000, 10, "categoryid", "C"),
    (4500, 20, "categoryid", "A"),
    (100, 30, "available", "1"),
    (100, 40, "categoryid", "B"),
    (9500, 40, "categoryid", "C"),
]
TRAIN_ROWS = [
    (1, 10, 4.0),
    (2, 10, 2.0),
    (2, 20, 9.0),
    (2, 30, 6.0),
    (3, 20, 2.0),
    (3, 40, 6.0),
]


@pytest.fixture
def events(spark):
    return make_df(spark, EVENT_ROWS, readers.EVENTS_SCHEMA)


@pytest.fixture
def category_rows(spark):
    return categories.category_rows(
        make_df(spark, PROPERTY_ROWS, readers.ITEM_PROPERTIES_SCHEMA)
    )


@pytest.fixture
def train(spark):
    return make_df(spark, TRAIN_ROWS, "visitorid bigint, itemid bigint, score double")


def test_excluded_time_range_has_inclusive_bounds(spark):
    timestamps = [1441065599999, 1441065600000, 1443657600000, 1443657600001, None]
    events_df = make_df(
        spark,
        [(ts_ms, 1, "view", 1, None) for ts_ms in timestamps],
        readers.EVENTS_SCHEMA,
    )
    assert collect_sorted(clean_events(events_df).select("ts_ms")) == [
        (1441065599999,),
        (1443657600001,),
    ]
    assert clean_events(events_df, excluded=None).count() == 4


def test_time_range_uses_midnight_in_given_timezone():
    local_range = TimeRange.between_midnights(
        date(2015, 9, 1), date(2015, 10, 1), "Europe/Berlin"
    )
    assert local_range == TimeRange(
        1441065600000 - 7_200_000, 1443657600000 - 7_200_000
    )


def test_event_types_are_weighted_by_inverse_frequency(events):
    weights_df = weighting.compute_event_weights(events).select("event", "weight")
    assert collect_sorted(weights_df) == [
        ("addtocart", 3),
        ("transaction", 6),
        ("view", 2),
    ]


def test_feedback_is_weighted_by_inverse_frequency_and_recency(events):
    assert collect_sorted(weighting.feedback(events)) == [
        (1, 10, 2000),
        (1, 20, 14000),
        (1, 50, 27000),
        (2, 10, 4000),
        (2, 20, 33000),
        (2, 30, 24000),
        (3, 20, 10000),
        (3, 40, 36000),
        (4, 10, 16000),
    ]


def test_cold_start_visitors_and_items_are_excluded_from_test_set(events):
    flagged_df = with_train_flag(events.select(EVENT_COLUMNS), 0.75)
    holdout = Holdout.weighted(flagged_df, weighting.compute_event_weights(events))
    assert collect_sorted(holdout.train.drop("events")) == TRAIN_ROWS
    assert collect_sorted(holdout.test.drop("events")) == [(1, 20, 2)]


def test_asof_join_assigns_category_at_event_time(events, category_rows):
    joined_df = categories.categorise_asof(deduplicate_events(events), category_rows)
    expected = zip([1000, 2000, 3000, 5000, 6000, 7000, 8000, 9000], "ABBAABAC")
    assert collect_sorted(joined_df.select("ts_ms", "category")) == list(expected)


def test_final_record_join_uses_last_record_instead_of_next(events, category_rows):
    joined_df = categories.categorise_by_final_record(
        deduplicate_events(events), category_rows
    )
    expected = zip([1000, 2000, 3000, 4000, 7000], "CCCAC")
    assert collect_sorted(joined_df.select("ts_ms", "category")) == list(expected)


def test_two_item_basket_produces_one_pair(events):
    assert collect_sorted(
        baskets.count_item_pairs(baskets.get_basket_items(events))
    ) == [(20, 30, 1)]


def test_lists_convert_between_long_packed_and_wide_formats(spark):
    ranked_rows = [(1, 1, 10), (1, 2, 20), (1, 3, 30), (3, 1, 20), (3, 2, 10)]
    packed_df = lists.pack_lists(
        make_df(spark, ranked_rows[::-1], "visitorid bigint, rank int, itemid bigint")
    )
    assert collect_sorted(lists.to_wide_format(packed_df, 3)) == [
        (1, 10, 20, 30),
        (3, 20, 10, None),
    ]
    assert collect_sorted(lists.explode_lists(packed_df)) == ranked_rows


def test_lookup_requires_exact_visitor_id_match(spark):
    packed_df = make_df(
        spark, [(3, [20, 10]), (4, [])], "visitorid bigint, itemids array<bigint>"
    )
    raw_ids = ["3", "4", "03", " 3", "visitorid", None]
    requests_df = make_df(
        spark,
        [(n, 0, raw_id) for n, raw_id in enumerate(raw_ids)],
        readers.LOOKUP_REQUESTS_SCHEMA,
    )
    assert collect_sorted(lists.build_responses(requests_df, packed_df)) == [
        (0, 200, '{"visitorid":"3","itemids":["20","10"]}'),
        (1, 200, '{"visitorid":"4","itemids":[]}'),
        *((n, 404, "Invalid visitorid") for n in range(2, 6)),
    ]
