"""Brute-force DuckDB reference SQL for the basket queries, enumerating every combination."""

from shelfrank.plans.shop_sql import BASKETS_CTE, CLEAN_CTE, TARGETS_CTE, top_k_sql

_BASKET_COUNT_SUBQUERY = "(SELECT count(DISTINCT transactionid) FROM baskets)"

ITEM_ASSOCIATIONS = f"""WITH {CLEAN_CTE}, {BASKETS_CTE},
support AS (SELECT itemid, count(*) AS held FROM baskets GROUP BY itemid)
SELECT item_a, item_b, baskets, baskets / a.held AS confidence_ab, baskets / b.held confidence_ba,
       confidence_ab / (b.held / {_BASKET_COUNT_SUBQUERY}) AS lift
FROM together JOIN support a ON a.itemid = item_a JOIN support b ON b.itemid = item_b
WHERE item_a < item_b"""

FREQUENT_ITEMSETS = f"""WITH RECURSIVE {CLEAN_CTE}, {BASKETS_CTE},
subsets AS (
    SELECT transactionid, [itemid] AS itemids FROM baskets
    UNION ALL
    SELECT transactionid, list_append(itemids, itemid)
    FROM subsets JOIN baskets USING (transactionid)
    WHERE len(itemids) < 4 AND itemid > itemids[-1]
)
SELECT itemids, len(itemids)::INT AS set_size, count(*) AS baskets,
       count(*) / {_BASKET_COUNT_SUBQUERY} AS support
FROM subsets WHERE len(itemids) > 1 GROUP BY itemids HAVING count(*) >= 2"""

ITEM_CLUSTERS = f"""WITH RECURSIVE {CLEAN_CTE}, {BASKETS_CTE},
links AS (SELECT item_a, item_b FROM together WHERE baskets >= 2),
reached AS (
    SELECT item_a AS origin, item_a AS itemid FROM links
    UNION SELECT origin, item_b FROM reached JOIN links ON item_a = itemid
)
SELECT itemid, min(origin) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE item_a = itemid) AS links
FROM reached GROUP BY itemid"""

BASKET_LISTS = f"""WITH {CLEAN_CTE}, {BASKETS_CTE}, {TARGETS_CTE},
chosen AS (
    SELECT DISTINCT visitorid, itemid FROM clean JOIN targets USING (visitorid)
    WHERE event IN ('addtocart', 'transaction')
),
scores AS (
    SELECT visitorid, item_b AS itemid, sum(baskets)::BIGINT AS score
    FROM chosen JOIN together ON item_a = chosen.itemid GROUP BY visitorid, item_b
)
{top_k_sql("scores ANTI JOIN chosen USING (visitorid, itemid)", 100)}"""
