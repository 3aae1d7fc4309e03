"""DuckDB reference SQL for the event queries."""

from shelfrank.plans.shop_sql import (
    CLEAN_CTE,
    MATRIX_CTE,
    CATEGORY_RECORDS_CTE,
    SPLIT_MATRICES_SELECT,
    WEIGHTS_CTE,
    top_k_sql,
    split_cte,
)

NUMBERED_EVENTS = f"""WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY ts_ms, visitorid, itemid, event) - 1 AS row_index,
       ts_ms, visitorid, event, itemid
FROM clean"""

DEDUPLICATED_EVENTS = f"""WITH {CLEAN_CTE}
SELECT ts_ms, visitorid, event, itemid, max(transactionid) AS transactionid, count(*) AS copies
FROM clean GROUP BY ALL"""

LOG_PROFILE = f"""WITH {CLEAN_CTE}, {CATEGORY_RECORDS_CTE},
incomplete AS (
    SELECT * FROM visitor_events
    WHERE ts_ms IS NULL OR visitorid IS NULL OR itemid IS NULL OR event IS NULL
)
SELECT (SELECT count(*) FROM visitor_events) AS raw_rows,
       (SELECT count(*) FROM incomplete) AS incomplete_rows,
       (SELECT count(*) FROM visitor_events) - (SELECT count(*) FROM incomplete) - count(*)
           AS excluded_rows,
       count(*) AS clean_rows, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       count(DISTINCT visitorid) AS visitors, count(DISTINCT itemid) AS items,
       count(DISTINCT transactionid) AS transactions,
       count(*) - count(DISTINCT (ts_ms, visitorid, event, itemid)) AS repeated_rows,
       count(DISTINCT itemid) FILTER (itemid NOT IN (SELECT itemid FROM records))
           AS uncategorised_items
FROM clean"""

EVENT_TYPES = f"""WITH {CLEAN_CTE}
SELECT event, count(*) AS events, min(ts_ms) AS first_ms FROM clean GROUP BY event"""

TYPE_WEIGHTS = f"""WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {split_cte(95)}
SELECT event, count(*) AS events, weight, count(*) FILTER (in_train) AS train_events,
       (SELECT count(*) FROM train) / nullif(train_events, 0) AS train_weight
FROM flagged JOIN weights USING (event) GROUP BY event, weight"""

SCORED_EVENTS = f"""WITH {CLEAN_CTE}, {WEIGHTS_CTE}
SELECT ts_ms, visitorid, event, itemid, weight AS score,
       weight * (ts_ms - min(ts_ms) OVER ()) AS recency_score
FROM clean JOIN weights USING (event)"""

INTERACTION_MATRIX = f"""WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {MATRIX_CTE}
SELECT visitorid, itemid, score FROM matrix"""

FEEDBACK_MATRIX = f"""WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {MATRIX_CTE}
SELECT visitorid, itemid, feedback AS score FROM matrix"""

INDEXED_MATRIX = f"""WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {MATRIX_CTE}
SELECT visitorid, itemid, dense_rank() OVER (ORDER BY visitorid) - 1 AS visitor_index,
       dense_rank() OVER (ORDER BY itemid) - 1 AS item_index, score
FROM matrix"""

FAVOURITE_ITEMS = (
    f"WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {MATRIX_CTE} {top_k_sql('matrix', 10)}"
)

EVENT_SPLIT_LABELS = f"""WITH {CLEAN_CTE}, {split_cte(80)},
checked AS (
    SELECT *, visitorid IN (SELECT visitorid FROM train) AS known_visitor,
           itemid IN (SELECT itemid FROM train) AS known_item
    FROM flagged
)
SELECT ts_ms, visitorid, event, itemid,
       CASE WHEN in_train THEN 'train' WHEN NOT known_visitor AND NOT known_item THEN 'cold_both'
            WHEN NOT known_visitor THEN 'cold_visitor' WHEN NOT known_item THEN 'cold_item'
            ELSE 'test' END AS side
FROM checked"""

SPLIT_MATRICES = (
    f"WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {split_cte(95)} {SPLIT_MATRICES_SELECT}"
)

_SHAPE_AGGREGATES = """
count(*) AS events, count(DISTINCT visitorid) AS visitors, count(DISTINCT itemid) AS items,
count(DISTINCT (visitorid, itemid)) AS pairs, max(visitorid) AS max_visitorid,
max(itemid) AS max_itemid, pairs / nullif(visitors * items, 0) AS density"""

MATRIX_SHAPES = f"""WITH {CLEAN_CTE}, {split_cte(95)}
SELECT 'all' AS matrix, {_SHAPE_AGGREGATES} FROM clean
UNION ALL SELECT 'train', {_SHAPE_AGGREGATES} FROM train
UNION ALL SELECT 'test', {_SHAPE_AGGREGATES} FROM test"""

ITEM_COVERAGE = f"""WITH {CLEAN_CTE}, {CATEGORY_RECORDS_CTE}, {split_cte(95)}
SELECT itemid, count(*) AS events, count(DISTINCT visitorid) AS visitors, min(ts_ms) AS first_ms,
       bool_or(in_train) AS in_train, itemid IN (SELECT itemid FROM records) AS has_category
FROM flagged GROUP BY itemid"""

TARGET_COVERAGE = f"""WITH {CLEAN_CTE}, {split_cte(95)},
counted AS (
    SELECT visitorid, count(*) AS times_listed,
           (SELECT count(*) FROM train WHERE visitorid = t.visitorid) AS train_events,
           (SELECT count(*) FROM flagged WHERE visitorid = t.visitorid AND NOT in_train)
               AS later_events
    FROM target_visitors t WHERE visitorid IS NOT NULL GROUP BY visitorid
)
SELECT *, CASE WHEN train_events > 0 THEN 'in_train' WHEN later_events > 0 THEN 'after_train'
               ELSE 'no_events' END AS status,
       visitorid IN (SELECT visitorid FROM visitor_factors) AS has_factors
FROM counted"""
