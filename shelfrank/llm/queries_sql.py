"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WHERE doc_id IS NOT NULL
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
