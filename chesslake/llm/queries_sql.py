"""DuckDB equivalents of the :mod:`chesslake.llm.queries` queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    compared AS (
        SELECT *, min(page_id) OVER (PARTITION BY payload) AS original,
            strlen(payload) >= 100 AND page_id > original AS is_revisit
        FROM payloads
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        if(is_revisit, 'revisit', 'response') AS record_type,
        if(is_revisit, original, NULL) AS refers_to
    FROM compared"""

EXACT_DUPLICATES = """
    WITH lowered AS (
        SELECT doc_id, translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS text
        FROM documents
    )
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id = keep_id AS kept, sha256(text) AS text_sha256
    FROM lowered WINDOW same AS (PARTITION BY text)"""
