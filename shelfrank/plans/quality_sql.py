"""DuckDB reference SQL for the quality queries, using brute-force pairwise comparison."""

from shelfrank.plans.shop_sql import (
    CANDIDATES_CTE,
    CLEAN_CTE,
    SCORE_EXPR,
    SERVED_CTE,
    split_cte,
)

_RANKED_CTE = f"""
held_out AS (SELECT DISTINCT visitorid, itemid FROM test SEMI JOIN candidates USING (itemid)),
scores AS (
    SELECT v.visitorid, i.itemid, {SCORE_EXPR} AS score FROM visitor_factors v, candidates i
    WHERE v.visitorid IN (SELECT visitorid FROM held_out)
),
ranked AS (
    SELECT s.*, row_number() OVER (PARTITION BY s.visitorid ORDER BY score DESC, s.itemid) AS rank,
           h.itemid IS NOT NULL AS positive, t.itemid IS NOT NULL AS seen
    FROM scores s LEFT JOIN held_out h USING (visitorid, itemid)
    LEFT JOIN (SELECT DISTINCT visitorid, itemid FROM train) t USING (visitorid, itemid)
)"""


def _auc_sql(negative_predicate: str = "NOT n.positive") -> str:
    return f"""
SELECT visitorid, count(DISTINCT p.itemid) AS positives, count(*) // positives AS negatives,
       avg(CASE WHEN p.score > n.score THEN 1 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS auc
FROM ranked p JOIN ranked n USING (visitorid) WHERE p.positive AND {negative_predicate} GROUP BY visitorid"""


def _popularity_fold_sql(train_pct: int) -> str:
    return f"""(WITH {CLEAN_CTE}, {split_cte(train_pct, until_pct=train_pct + 10)},
popular AS (
    SELECT itemid, count(DISTINCT visitorid) FILTER (in_train) AS score,
           row_number() OVER (ORDER BY score DESC, itemid) AS rank
    FROM flagged GROUP BY itemid
),
held_out AS (SELECT DISTINCT visitorid, itemid, true AS positive FROM test),
ranked AS (
    SELECT visitorid, itemid, score, rank, positive IS NOT NULL AS positive
    FROM (SELECT * FROM (SELECT DISTINCT visitorid FROM test), popular)
    LEFT JOIN held_out USING (visitorid, itemid)
),
hits AS (
    SELECT visitorid, count(*) FILTER (positive AND rank <= 100) AS hits FROM ranked GROUP BY ALL
)
SELECT {train_pct} AS train_pct, (SELECT count(*) FROM train) AS train_events,
       (SELECT count(*) FROM test) AS test_events, count(*) AS visitors, avg(auc) AS mean_auc,
       avg(hits / 100) AS mean_precision
FROM ({_auc_sql()}) JOIN hits USING (visitorid))"""


_RANKED_95_PREFIX = (
    f"WITH {CLEAN_CTE}, {split_cte(95)}, {CANDIDATES_CTE}, {_RANKED_CTE}"
)

HELD_OUT_RANKS = f"""{_RANKED_95_PREFIX}
SELECT visitorid, itemid, score, rank, seen AS seen_in_train FROM ranked WHERE positive"""

VISITOR_AUC = f"{_RANKED_95_PREFIX} {_auc_sql()}"

MEAN_AUC = f"""WITH {CLEAN_CTE}, {split_cte(80)}, {CANDIDATES_CTE}, {_RANKED_CTE}
SELECT false AS exclude_train, count(*) AS visitors, avg(auc) AS mean_auc FROM ({_auc_sql()})
UNION ALL SELECT true, count(*), avg(auc) FROM ({_auc_sql("NOT n.positive AND NOT n.seen")})"""

PRECISION_AND_RECALL = f"""{_RANKED_95_PREFIX}
SELECT visitorid, k, count(*) FILTER (rank <= k) AS hits, hits / k AS precision_at_k,
       hits / count(*) AS recall_at_k
FROM ranked, (VALUES (10), (100)) lengths(k) WHERE positive GROUP BY visitorid, k"""

ROC_POINTS = f"""{_RANKED_95_PREFIX},
by_rank AS (
    SELECT rank, count(*) FILTER (positive) AS good, count(*) FILTER (NOT positive) AS bad
    FROM ranked GROUP BY rank
),
cutoffs AS (
    SELECT pct::INT AS pct, ceil(pct * (SELECT count(*) FROM candidates) / 100)::BIGINT AS cutoff
    FROM range(1, 101) shares(pct)
)
SELECT pct, cutoff, sum(good) FILTER (rank <= cutoff)::BIGINT AS true_positives,
       sum(bad) FILTER (rank <= cutoff)::BIGINT AS false_positives,
       true_positives / nullif(sum(good), 0) AS tpr, false_positives / nullif(sum(bad), 0) AS fpr
FROM cutoffs, by_rank GROUP BY pct, cutoff"""

POPULARITY_BACKTEST = " UNION ALL ".join(
    _popularity_fold_sql(train_pct) for train_pct in (60, 70, 80, 90)
)

LIST_QUALITY = f"""WITH {CLEAN_CTE}, {split_cte(95)}, {SERVED_CTE},
places AS (
    SELECT visitorid, itemid, min(rank) AS rank
    FROM test SEMI JOIN served USING (visitorid) LEFT JOIN entries USING (visitorid, itemid)
    GROUP BY ALL
)
SELECT visitorid, count(*) AS positives, count(rank) AS hits, hits / 100 AS precision_at_100,
       coalesce(1 / min(rank), 0) AS reciprocal_rank,
       coalesce(sum(1 / log2(rank + 1)), 0)
           / list_sum(list_transform(range(least(count(*), 100)), lambda r: 1 / log2(r + 2))) ndcg
FROM places GROUP BY visitorid"""
