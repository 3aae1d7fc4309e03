"""DuckDB reference SQL for the streaming queries' results after all input is processed."""

from shelfrank.plans.categories_sql import AS_OF_JOIN_CTE
from shelfrank.plans.shop_sql import (
    BASKETS_CTE,
    CLEAN_CTE,
    LINES_CTE,
    MATRIX_CTE,
    CATEGORY_RECORDS_CTE,
    SERVED_CTE,
    WEIGHTS_CTE,
)

DELIVERED_EVENTS = f"""WITH {LINES_CTE}
SELECT DISTINCT ts_ms, visitorid, event, itemid FROM delivered
WHERE ts_ms NOT BETWEEN 1441065600000 AND 1443657600000"""

DAILY_COUNTS = f"""WITH {CLEAN_CTE},
days AS (SELECT epoch_ms(date_trunc('day', epoch_ms(ts_ms))) AS day_ms, event FROM clean)
SELECT day_ms, event, count(*) AS events,
       sum(count(*)) OVER (PARTITION BY day_ms) / count(*) AS weight
FROM days GROUP BY day_ms, event"""

RUNNING_FEEDBACK = f"""WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {MATRIX_CTE}
SELECT visitorid, itemid, events, feedback AS score FROM matrix"""

PAIR_COUNTS = (
    f"WITH {CLEAN_CTE}, {BASKETS_CTE} SELECT * FROM together WHERE item_a < item_b"
)

ENRICHED_EVENTS = f"""WITH {CLEAN_CTE}, {CATEGORY_RECORDS_CTE}, {AS_OF_JOIN_CTE}
SELECT * EXCLUDE (category_ms) FROM joined WHERE category IS NOT NULL"""

CURRENT_CATEGORIES = f"""WITH {CATEGORY_RECORDS_CTE}
SELECT itemid, arg_max(category, category_ms) AS category, max(category_ms) AS category_ms,
       min(category_ms) AS first_ms
FROM records GROUP BY itemid"""

HOURLY_TRAFFIC = f"""WITH {SERVED_CTE}
SELECT epoch_ms(date_trunc('hour', epoch_ms(ts_ms))) AS hour_ms, count(*) AS requests,
       count(visitorid) AS found, requests - found AS missed, count(DISTINCT visitorid) AS visitors
FROM (SELECT DISTINCT * FROM lookup_requests) LEFT JOIN served ON visitor_text = visitorid::VARCHAR
GROUP BY 1"""

RERANKED_LISTS = f"""WITH {LINES_CTE}, {SERVED_CTE},
used AS (
    SELECT DISTINCT visitorid, itemid, factors FROM delivered JOIN item_factors USING (itemid)
    WHERE ts_ms NOT BETWEEN 1441065600000 AND 1443657600000
),
listed AS (SELECT visitorid, itemid, min(rank) AS place FROM entries GROUP BY ALL),
scored AS (
    SELECT l.visitorid, l.itemid, place,
           coalesce(sum(list_dot_product(i.factors, u.factors) ORDER BY u.itemid), 0) AS score
    FROM listed l LEFT JOIN item_factors i USING (itemid) LEFT JOIN used u USING (visitorid)
    GROUP BY ALL
)
SELECT visitorid,
       row_number() OVER (PARTITION BY visitorid ORDER BY score DESC, place)::INT AS rank,
       itemid, score
FROM scored"""
