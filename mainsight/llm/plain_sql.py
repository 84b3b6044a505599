"""Unoptimised DuckDB SQL versions of corpus queries, used as reference implementations in tests."""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), entries AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS source FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links USING (source)
)
SELECT doc_id, n_shingles, min(source) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL)
               AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
