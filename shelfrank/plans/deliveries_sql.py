"""DuckDB reference SQL for the delivery queries."""

from shelfrank.plans.shop_sql import CLEAN_CTE, LINES_CTE, MATRIX_CTE, WEIGHTS_CTE

INGESTED_EVENTS = f"WITH {LINES_CTE} SELECT * FROM delivered"

LINE_OUTCOMES = f"""WITH {LINES_CTE}
SELECT file_name, outcome, count(*) AS lines, min(line_no) AS first_line_no,
       count(*) / (SELECT count(*) FROM event_lines WHERE file_name = c.file_name) AS share
FROM classified c GROUP BY file_name, outcome"""

MERGED_LOG = f"""WITH {LINES_CTE},
log AS (SELECT ts_ms, visitorid, event, itemid, transactionid FROM visitor_events)
SELECT *, false AS inserted FROM log
UNION ALL
SELECT *, true FROM (SELECT * EXCLUDE (file_name, line_no) FROM delivered EXCEPT FROM log)"""

REFRESHED_INTERACTIONS = f"""WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {MATRIX_CTE}
SELECT visitorid, itemid, events, last_ms, score,
       CASE WHEN last_ms < 1438387200000 THEN 'kept' WHEN first_ms >= 1438387200000 THEN 'inserted'
            ELSE 'updated' END AS action
FROM matrix"""

PROPERTY_SNAPSHOT = """
SELECT itemid, property, last(prop_value ORDER BY ts_ms, prop_value) AS prop_value,
       max(ts_ms) AS ts_ms, count(DISTINCT ts_ms) AS versions
FROM item_properties WHERE COLUMNS(*) IS NOT NULL GROUP BY itemid, property"""
