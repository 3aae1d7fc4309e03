"""DuckDB reference SQL for the category queries."""

from shelfrank.plans.shop_sql import (
    CLEAN_CTE,
    CATEGORY_RECORDS_CTE,
    SPLIT_MATRICES_SELECT,
    WEIGHTS_CTE,
    split_cte,
)

AS_OF_JOIN_CTE = """
joined AS (
    SELECT c.ts_ms, c.visitorid, c.event, c.itemid, r.category, r.category_ms
    FROM clean c ASOF LEFT JOIN records r ON c.itemid = r.itemid AND c.ts_ms >= r.category_ms
)"""

_BEFORE_FINAL_CTE = """
before_final AS (
    SELECT DISTINCT ts_ms, visitorid, event, itemid, category, category_ms
    FROM clean JOIN final_records USING (itemid) WHERE ts_ms < category_ms
)"""

CATEGORY_RECORDS = f"WITH {CATEGORY_RECORDS_CTE} SELECT itemid, category_ms AS ts_ms, category FROM records"

CATEGORY_PERIODS = f"""WITH {CATEGORY_RECORDS_CTE},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY category_ms)
            - row_number() OVER (PARTITION BY itemid, category ORDER BY category_ms) AS run
    FROM records
)
SELECT itemid, min(category_ms) AS valid_from_ms,
       lead(min(category_ms)) OVER (PARTITION BY itemid ORDER BY min(category_ms)) AS valid_to_ms,
       category, count(*) AS records
FROM runs GROUP BY itemid, category, run"""

EVENTS_WITH_CATEGORY = f"""WITH {CLEAN_CTE}, {CATEGORY_RECORDS_CTE}, {AS_OF_JOIN_CTE}
SELECT DISTINCT * FROM joined WHERE category IS NOT NULL"""

EVENTS_WITH_FINAL_CATEGORY = f"WITH {CLEAN_CTE}, {CATEGORY_RECORDS_CTE}, {_BEFORE_FINAL_CTE} SELECT * FROM before_final"

EVENTS_WITH_ANY_CATEGORY = f"""WITH {CLEAN_CTE}, {CATEGORY_RECORDS_CTE}, {AS_OF_JOIN_CTE}
SELECT ts_ms, visitorid, event, itemid, coalesce(category, 'unknown') AS category,
       CASE WHEN category_ms IS NOT NULL THEN 'recorded'
            WHEN itemid IN (SELECT itemid FROM records) THEN 'before_first_record'
            ELSE 'no_record' END AS origin
FROM joined"""

JOIN_COMPARISON = f"""WITH {CLEAN_CTE}, {CATEGORY_RECORDS_CTE}, {AS_OF_JOIN_CTE}
SELECT j.itemid, count(*) AS events,
       (SELECT count(*) FROM records WHERE itemid = j.itemid) AS records,
       (SELECT count(*) FROM clean JOIN records USING (itemid)
        WHERE itemid = j.itemid AND category_ms > ts_ms) AS future_pairs,
       count(j.category) AS with_past, count(f.category) AS with_future,
       count(*) FILTER (j.category <> f.category) AS conflicts
FROM joined j LEFT JOIN final_records f ON f.itemid = j.itemid AND f.category_ms > j.ts_ms
GROUP BY j.itemid"""

ITEM_FEATURES = f"""WITH {CLEAN_CTE}, {CATEGORY_RECORDS_CTE}, {split_cte(95)},
known AS (SELECT * FROM records WHERE category_ms <= (SELECT max(ts_ms) FROM train)),
features AS (
    SELECT itemid, 'identity' AS kind, itemid::VARCHAR AS feature
    FROM (SELECT itemid FROM clean UNION SELECT itemid FROM known)
    UNION ALL SELECT itemid, 'category', arg_max(category, category_ms) FROM known GROUP BY itemid
)
SELECT *, count(*) OVER (PARTITION BY kind, feature) AS feature_items FROM features"""

HYBRID_MATRICES = f"""WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {CATEGORY_RECORDS_CTE}, {AS_OF_JOIN_CTE},
kept AS (SELECT DISTINCT * FROM joined WHERE category IS NOT NULL),
{split_cte(95, "kept")} {SPLIT_MATRICES_SELECT}"""

FINAL_CATEGORY_MATRICES = f"""WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {CATEGORY_RECORDS_CTE}, {_BEFORE_FINAL_CTE},
{split_cte(95, "before_final")} {SPLIT_MATRICES_SELECT}"""

CATEGORY_AFFINITY = f"""WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {CATEGORY_RECORDS_CTE}, {AS_OF_JOIN_CTE}
SELECT visitorid, category, count(*) AS events, count(DISTINCT itemid) AS items,
       sum(weight) AS score, sum(weight) / sum(sum(weight)) OVER (PARTITION BY visitorid) AS share
FROM joined JOIN weights USING (event) WHERE category IS NOT NULL GROUP BY visitorid, category"""

CATEGORY_FUNNEL = f"""WITH {CLEAN_CTE}, {CATEGORY_RECORDS_CTE},
views AS (
    SELECT visitorid, itemid, min(ts_ms) AS view_ms FROM clean WHERE event = 'view' GROUP BY ALL
),
carts AS (
    SELECT visitorid, itemid, min(ts_ms) AS cart_ms FROM clean JOIN views USING (visitorid, itemid)
    WHERE event = 'addtocart' AND ts_ms >= view_ms GROUP BY ALL
),
buys AS (
    SELECT visitorid, itemid, min(ts_ms) AS buy_ms FROM clean JOIN carts USING (visitorid, itemid)
    WHERE event = 'transaction' AND ts_ms >= cart_ms GROUP BY ALL
)
SELECT coalesce(category, 'unknown') AS category, count(*) AS viewed, count(cart_ms) AS carted,
       count(buy_ms) AS bought, carted / viewed AS cart_rate, bought / nullif(carted, 0) AS buy_rate
FROM views LEFT JOIN carts USING (visitorid, itemid) LEFT JOIN buys USING (visitorid, itemid)
LEFT JOIN final_records USING (itemid) GROUP BY 1"""

INFERRED_CATEGORIES = f"""WITH {CLEAN_CTE}, {CATEGORY_RECORDS_CTE},
lacking AS (SELECT DISTINCT visitorid, itemid FROM clean ANTI JOIN final_records USING (itemid)),
interests AS (SELECT DISTINCT visitorid, category FROM clean JOIN final_records USING (itemid)),
ballots AS (SELECT * FROM lacking JOIN interests USING (visitorid)),
turnout AS (SELECT itemid, count(DISTINCT visitorid) AS voters FROM ballots GROUP BY itemid),
winners AS (
    SELECT itemid, category, count(*) AS votes FROM ballots GROUP BY itemid, category
    QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY count(*) DESC, category DESC) = 1
)
SELECT DISTINCT itemid, coalesce(category, 'unknown') AS category, coalesce(votes, 0) AS votes,
       coalesce(voters, 0) AS voters
FROM lacking LEFT JOIN winners USING (itemid) LEFT JOIN turnout USING (itemid)"""
