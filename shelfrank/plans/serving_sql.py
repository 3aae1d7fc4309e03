"""DuckDB reference SQL for the serving queries."""

from shelfrank.plans.shop_sql import (
    CLEAN_CTE,
    SCORE_EXPR,
    SERVED_CTE,
    TARGETS_CTE,
    top_k_sql,
)

_NEW_LISTS_CTE = f"""
scores AS (
    SELECT v.visitorid, i.itemid, {SCORE_EXPR} AS score
    FROM targets JOIN visitor_factors v USING (visitorid), item_factors i
),
best AS ({top_k_sql("scores", 100)}),
fresh AS (
    SELECT visitorid, coalesce(list(itemid ORDER BY rank) FILTER (rank > 0), []) AS itemids
    FROM targets JOIN visitor_factors USING (visitorid) LEFT JOIN best USING (visitorid)
    GROUP BY visitorid
)"""

LOOKUP_RESPONSES = f"""WITH {SERVED_CTE}
SELECT DISTINCT request_id, if(visitorid IS NULL, 404, 200) AS status,
       if(visitorid IS NULL, 'Invalid visitorid',
          '{{"visitorid":"' || visitorid || '","itemids":['
          || array_to_string(list_transform(itemids, lambda item: '"' || item || '"'), ',')
          || ']}}') AS body
FROM lookup_requests LEFT JOIN served ON visitor_text = visitorid::VARCHAR"""

MISSED_LOOKUPS = """
WITH calls AS (
    SELECT DISTINCT request_id, ts_ms, coalesce(visitor_text, '') AS visitor_text
    FROM lookup_requests ANTI JOIN served_lists ON visitor_text = visitorid::VARCHAR
)
SELECT visitor_text, count(*) AS requests, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       EXISTS (FROM visitor_events WHERE visitorid::VARCHAR = visitor_text) AS known_visitor
FROM calls GROUP BY visitor_text"""

LOOKUP_OUTCOMES = f"""WITH {CLEAN_CTE}, {SERVED_CTE},
answered AS (
    SELECT DISTINCT request_id, ts_ms, visitorid, itemids
    FROM lookup_requests JOIN served ON visitor_text = visitorid::VARCHAR
),
credited AS (
    SELECT request_id, event, list_position(itemids, itemid) AS place
    FROM (SELECT *, row_number() OVER () AS number FROM clean) c JOIN answered a USING (visitorid)
    WHERE c.ts_ms - a.ts_ms BETWEEN 0 AND 1800000
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY a.ts_ms DESC, request_id DESC) = 1
)
SELECT request_id, visitorid, count(event) AS events, count(place) AS hits,
       count(place) FILTER (event = 'transaction') AS purchases, min(place) AS best_rank
FROM answered LEFT JOIN credited USING (request_id) GROUP BY request_id, visitorid"""

LIST_ENTRIES = f"WITH {SERVED_CTE} SELECT * FROM entries"

LIST_AUDIT = f"""WITH {CLEAN_CTE}, {TARGETS_CTE}, {SERVED_CTE},
everyone AS (SELECT visitorid AS id FROM served UNION SELECT visitorid FROM targets),
counted AS (
    SELECT id AS visitorid, id IN (SELECT visitorid FROM targets) AS is_target,
           (SELECT count(*) FROM list_lines WHERE visitorid = id) AS lines,
           (SELECT count(DISTINCT slots) FROM list_lines WHERE visitorid = id) AS versions,
           (SELECT count(*) FROM entries WHERE visitorid = id)::INT AS entries,
           (SELECT count(*) - count(DISTINCT itemid) FROM entries WHERE visitorid = id)::INT
               AS repeats,
           (SELECT count(DISTINCT itemid) FROM entries ANTI JOIN clean USING (itemid)
            WHERE entries.visitorid = id)::INT AS unknown_items
    FROM everyone
)
SELECT *, is_target AND versions = 1 AND entries = 100 AND repeats = 0 AND unknown_items = 0 AS ok
FROM counted"""

ITEM_EXPOSURE = f"""WITH {CLEAN_CTE}, {SERVED_CTE},
items AS (SELECT itemid AS id FROM entries UNION SELECT itemid FROM clean)
SELECT id AS itemid, (SELECT count(DISTINCT visitorid) FROM entries WHERE itemid = id) AS lists,
       (SELECT min(rank) FROM entries WHERE itemid = id) AS best_rank,
       (SELECT count(DISTINCT visitorid) FROM clean WHERE itemid = id) AS visitors,
       (SELECT count(DISTINCT visitorid) FROM clean SEMI JOIN entries USING (visitorid, itemid)
        WHERE itemid = id) AS served_visitors
FROM items"""

ROLLED_OUT_LISTS = f"""WITH {TARGETS_CTE}, {SERVED_CTE}, {_NEW_LISTS_CTE}
SELECT visitorid, coalesce(f.itemids, s.itemids) AS itemids,
       CASE WHEN s.itemids IS NULL THEN 'inserted' WHEN f.itemids IS NULL THEN 'kept'
            ELSE 'replaced' END AS action,
       if(action = 'replaced', len(list_intersect(f.itemids, s.itemids)), NULL)::INT AS shared_items
FROM served s FULL JOIN fresh f USING (visitorid)"""

WIDE_EXPORT = f"""WITH {TARGETS_CTE}, {_NEW_LISTS_CTE}
SELECT visitorid, {", ".join(f"itemids[{index + 1}] AS item_{index}" for index in range(100))}
FROM target_visitors JOIN fresh USING (visitorid)"""
