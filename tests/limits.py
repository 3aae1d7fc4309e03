"""Reduced size limits that make small test tables exercise the large-scale code paths."""

TINY_LIMITS = {
    "shelfrank.models.catalogue.BLOCK_ITEMS": 25,
    "shelfrank.models.catalogue.TILE_ROWS": 15,
    "shelfrank.models.item_block._SORTED_PAIRS": 3,
    "shelfrank.models.warp.BLOCK_PAIRS": 200,
    "shelfrank.models.warp.VISITOR_PAIRS": 10,
    "shelfrank.operators.baskets.CHUNK_ITEMS": 4,
    "shelfrank.operators.categories.MAX_COMPARED_RECORDS": 2,
    "shelfrank.operators.components.TASK_EDGES": 5,
    "shelfrank.operators.sparse_product.DENSE_QUERIES": 2,
    "shelfrank.operators.sparse_product.MAX_QUERY_ENTRIES": 3000,
    "shelfrank.operators.sparse_product.MIN_DEPTH": 1,
    "shelfrank.operators.splitting.MAX_FETCHED_EVENTS": 0,
    "shelfrank.operators.weighting.MAX_BROADCAST_TYPES": 2,
}
