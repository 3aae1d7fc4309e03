"""Compare threshold-based top-k search with the brute-force sparse product."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from shelfrank.sources import scratch
from tests.comparison import make_df, collect_sorted


def brute_force_top_k(queries, postings, excluded, k):
    scores = defaultdict(Counter)
    for query, query_key, weight in queries:
        for posting_key, candidate, value in postings:
            if query_key == posting_key and (query, candidate) not in excluded:
                scores[query][candidate] += weight * value
    return sorted(
        (query, rank, *entry)
        for query, candidate_scores in scores.items()
        for rank, entry in enumerate(
            sorted(candidate_scores.items(), key=lambda e: (-e[1], e[0]))[:k], 1
        )
    )


def make_random_inputs(seed, max_value):
    rng = random.Random(seed)
    postings = [
        (key, candidate, rng.randint(0, max_value))
        for key, size in enumerate([150, 120, 90, 30, 9, 3, 1, 0])
        for candidate in rng.sample(range(200), size)
    ]
    queries = [
        (query, key, rng.randint(1, max_value))
        for query in range(80)
        for key in rng.sample(range(8), rng.randint(1, 8))
    ]
    excluded = {
        (query, rng.randrange(200))
        for query in range(0, 90, 3)
        for _ in range(3 * query)
    }
    return queries, postings, excluded


FEEDBACK_SCHEMA = "visitorid bigint, itemid bigint, score double"


def counted(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize("values, totals", [([], [0, 0]), ([None, 1, 5, 5], [4, 11])])
def test_totals_are_computed_before_filtering_in_single_pass(spark, values, totals):
    df, rows_read = counted(make_df(spark, [(value,) for value in values], "n int"))
    materialized_df, actual_totals = scratch.materialize_with_totals(
        df.repartition("n"), "count(*)", "sum(n)", keep="n > 1"
    )
    assert actual_totals == totals and collect_sorted(materialized_df) == [
        (5,)
    ] * values.count(5)
    assert rows_read.value == len(values)
