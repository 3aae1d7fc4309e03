"""DuckDB reference SQL for the recommendation queries, using brute-force scoring."""

from shelfrank.plans.shop_sql import (
    CANDIDATES_CTE,
    CLEAN_CTE,
    MATRIX_CTE,
    CATEGORY_RECORDS_CTE,
    SCORE_EXPR,
    TARGETS_CTE,
    WEIGHTS_CTE,
    top_k_sql,
    split_cte,
)

_SCORES_CTE = f"""
scores AS (
    SELECT v.visitorid, i.* EXCLUDE (factors, bias), {SCORE_EXPR} AS score
    FROM targets JOIN visitor_factors v USING (visitorid), candidates i
)"""

_HYBRID_ITEMS_CTE = """
inherited AS (SELECT * FROM final_records JOIN category_factors USING (category)),
hybrid AS (
    SELECT itemid, c.category, o.factors IS NULL AS cold,
           list_transform(range(1, 11),
                          lambda n: coalesce(o.factors[n], 0) + coalesce(c.factors[n], 0)) factors,
           coalesce(o.bias, 0) + coalesce(c.bias, 0) AS bias
    FROM item_factors o FULL JOIN inherited c USING (itemid)
)"""


def _neighbours_sql(query_matrix: str, k: int) -> str:
    return f"""
SELECT a.visitorid,
       row_number() OVER (PARTITION BY a.visitorid
                          ORDER BY sum(a.feedback * b.feedback) DESC, b.visitorid)::INT AS rank,
       b.visitorid AS neighbourid, sum(a.feedback * b.feedback) AS similarity
FROM {query_matrix} a JOIN matrix b ON a.itemid = b.itemid AND a.visitorid <> b.visitorid
GROUP BY a.visitorid, b.visitorid HAVING similarity > 0 QUALIFY rank <= {k}"""


TOP_ITEMS = f"WITH {CLEAN_CTE}, {TARGETS_CTE}, {CANDIDATES_CTE}, {_SCORES_CTE} {top_k_sql('scores', 100)}"

TOP_UNSEEN_ITEMS = f"""WITH {CLEAN_CTE}, {TARGETS_CTE}, {CANDIDATES_CTE}, {_SCORES_CTE}
{top_k_sql("scores ANTI JOIN clean USING (visitorid, itemid)", 100)}"""

TOP_HYBRID_ITEMS = f"""WITH {TARGETS_CTE}, {CATEGORY_RECORDS_CTE}, {_HYBRID_ITEMS_CTE},
candidates AS (SELECT * FROM hybrid), {_SCORES_CTE} {top_k_sql("scores", 100, "itemid, score, cold")}"""

TOP_COLD_ITEMS = f"""WITH {TARGETS_CTE}, {CATEGORY_RECORDS_CTE}, {_HYBRID_ITEMS_CTE},
candidates AS (SELECT * FROM hybrid WHERE cold), {_SCORES_CTE}
{top_k_sql("scores", 10, "itemid, category, score")}"""

FALLBACK_LISTS = f"""WITH {CLEAN_CTE}, {TARGETS_CTE}, {split_cte(95)},
popular AS (SELECT itemid, count(DISTINCT visitorid) AS score FROM train GROUP BY itemid),
strangers AS (SELECT * FROM targets ANTI JOIN train USING (visitorid))
{top_k_sql("strangers, popular", 100, "itemid, score AS popularity")}"""

CATEGORY_LISTS = f"""WITH {CLEAN_CTE}, {TARGETS_CTE}, {CATEGORY_RECORDS_CTE},
placed AS (SELECT * FROM clean JOIN final_records USING (itemid)),
interest AS (
    SELECT visitorid, category, count(*) AS events FROM placed JOIN targets USING (visitorid)
    GROUP BY ALL
),
reach AS (SELECT itemid, category, count(DISTINCT visitorid) AS visitors FROM placed GROUP BY ALL),
scores AS (SELECT *, events * visitors AS score FROM interest JOIN reach USING (category))
{top_k_sql("scores ANTI JOIN clean USING (visitorid, itemid)", 100, "itemid, category, score")}"""

NEAREST_NEIGHBOURS = (
    f"WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {MATRIX_CTE} {_neighbours_sql('matrix', 10)}"
)

NEIGHBOUR_LISTS = f"""WITH {CLEAN_CTE}, {WEIGHTS_CTE}, {MATRIX_CTE}, {TARGETS_CTE},
asking AS (SELECT * FROM matrix JOIN targets USING (visitorid)),
nearest AS ({_neighbours_sql("asking", 50)}),
scores AS (
    SELECT n.visitorid, m.itemid, sum(similarity * feedback ORDER BY neighbourid) AS score
    FROM nearest n JOIN matrix m ON m.visitorid = n.neighbourid GROUP BY ALL
)
{top_k_sql("scores ANTI JOIN matrix USING (visitorid, itemid)", 100)}"""

CLOSEST_ITEMS = """
WITH products AS (
    SELECT a.itemid, b.itemid AS other, list_dot_product(a.factors, b.factors) AS similarity
    FROM item_factors a JOIN item_factors b ON a.itemid <> b.itemid
)
SELECT itemid, row_number() OVER (PARTITION BY itemid ORDER BY similarity DESC, other)::INT AS rank,
       other AS similar_itemid, similarity
FROM products QUALIFY rank <= 10"""
