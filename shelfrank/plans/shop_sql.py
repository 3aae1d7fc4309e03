"""Common table expressions shared by the DuckDB reference queries."""

CLEAN_CTE = """
clean AS (
    SELECT * FROM visitor_events
    WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND event IS NOT NULL
      AND ts_ms NOT BETWEEN 1441065600000 AND 1443657600000
)"""

WEIGHTS_CTE = """
weights AS (
    SELECT event, (SELECT count(*) FROM clean) / count(*) AS weight FROM clean GROUP BY event
)"""

MATRIX_CTE = """
matrix AS (
    SELECT visitorid, itemid, count(*) AS events, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
           sum(weight ORDER BY event) AS score,
           sum(weight * (ts_ms - (SELECT min(ts_ms) FROM clean)) ORDER BY event, ts_ms) AS feedback
    FROM clean JOIN weights USING (event) GROUP BY visitorid, itemid
)"""

TARGETS_CTE = """
targets AS (SELECT DISTINCT visitorid FROM target_visitors WHERE visitorid IS NOT NULL)"""

CATEGORY_RECORDS_CTE = """
records AS (
    SELECT itemid, ts_ms AS category_ms, max(prop_value) AS category FROM item_properties
    WHERE property = 'categoryid'
      AND itemid IS NOT NULL AND ts_ms IS NOT NULL AND prop_value IS NOT NULL
    GROUP BY itemid, ts_ms
),
final_records AS (
    SELECT * FROM records QUALIFY category_ms = max(category_ms) OVER (PARTITION BY itemid)
)"""

CANDIDATES_CTE = """
candidates AS (SELECT * FROM item_factors WHERE itemid IN (SELECT itemid FROM clean))"""

# Predicted score; expects the visitor factors aliased as v and the item factors as i.
SCORE_EXPR = "list_dot_product(v.factors, i.factors) + v.bias + i.bias"

SERVED_CTE = f"""
list_lines AS (
    SELECT line_no, visitorid, [{", ".join(f"item_{index}" for index in range(100))}] AS slots
    FROM served_lists WHERE visitorid IS NOT NULL
),
served AS (
    SELECT visitorid, list_filter(slots, lambda item: item IS NOT NULL) AS itemids FROM list_lines
    QUALIFY line_no = max(line_no) OVER (PARTITION BY visitorid)
),
entries AS (
    SELECT visitorid, generate_subscripts(itemids, 1)::INT AS rank, unnest(itemids) AS itemid
    FROM served
)"""

BASKETS_CTE = """
baskets AS (
    SELECT DISTINCT transactionid, itemid FROM clean
    WHERE event = 'transaction' AND transactionid IS NOT NULL
),
together AS (
    SELECT a.itemid AS item_a, b.itemid AS item_b, count(*) AS baskets
    FROM baskets a JOIN baskets b USING (transactionid) WHERE a.itemid <> b.itemid GROUP BY ALL
)"""

LINES_CTE = """
trimmed AS (
    SELECT *, if(ends_with(line_text, chr(13)), line_text[:-2], line_text) AS body FROM event_lines
),
split AS (
    SELECT *, list_transform(string_split(body, ','),
                             lambda f: if(f LIKE '"%"', f[2:-2], f)) AS f
    FROM trimmed
),
classified AS (
    SELECT *, CASE
        WHEN body = '' THEN 'blank'
        WHEN body = 'timestamp,visitorid,event,itemid,transactionid' THEN 'header'
        WHEN len(f) <> 5 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_timestamp'
        WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_visitorid'
        WHEN f[3] = '' THEN 'bad_event'
        WHEN NOT regexp_full_match(f[4], '[0-9]{1,18}') THEN 'bad_itemid'
        WHEN NOT regexp_full_match(f[5], '[0-9]{0,18}') THEN 'bad_transactionid'
        ELSE 'valid' END AS outcome
    FROM split
),
delivered AS (
    SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS ts_ms,
           try_cast(f[2] AS BIGINT) AS visitorid, f[3] AS event,
           try_cast(f[4] AS BIGINT) AS itemid, try_cast(f[5] AS BIGINT) AS transactionid
    FROM classified WHERE outcome = 'valid'
)"""


def split_cte(train_pct: int, source: str = "clean", until_pct: int = 100) -> str:
    """Build CTEs that split ``source`` chronologically into ``train`` and warm-start ``test`` rows."""
    return f"""
ordered AS (
    SELECT *, row_number() OVER (ORDER BY ts_ms, visitorid, itemid, event) AS place,
           count(*) OVER () AS total
    FROM {source}
),
flagged AS (SELECT *, place <= total * {train_pct} // 100 AS in_train FROM ordered),
train AS (SELECT * FROM flagged WHERE in_train),
test AS (
    SELECT * FROM flagged WHERE NOT in_train AND place <= total * {until_pct} // 100
      AND visitorid IN (SELECT visitorid FROM train) AND itemid IN (SELECT itemid FROM train)
)"""


def top_k_sql(source: str, k: int, columns: str = "itemid, score") -> str:
    """Build a query that selects each visitor's top ``k`` rows from ``source`` by score."""
    return f"""
SELECT visitorid, row_number() OVER (PARTITION BY visitorid ORDER BY score DESC, itemid)::INT
       AS rank, {columns}
FROM {source} QUALIFY rank <= {k}"""


SPLIT_MATRICES_SELECT = """
SELECT side, visitorid, itemid, count(*) AS events, sum(weight) AS score
FROM (SELECT 'train' AS side, * FROM train UNION ALL SELECT 'test', * FROM test)
JOIN weights USING (event) GROUP BY ALL"""
