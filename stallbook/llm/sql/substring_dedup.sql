-- One row per byte, written as two hex digits, with the 50 bytes that start there.
WITH bytes AS (
    SELECT doc_id, unnest(digits) AS byte, unnest(range(len(digits))) AS position
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS digits FROM documents)
), positions AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS ahead
    FROM bytes
), repeats AS (
    SELECT * EXCLUDE (ahead),
        len(ahead) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_repeat
    FROM positions
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING)
        AS removed
    FROM repeats
), marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY position)
        AS starts_span
    FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (starts_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY 1
