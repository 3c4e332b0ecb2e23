-- Each document's group of texts that are equal but for their white space.
SELECT
    doc_id,
    min(doc_id) OVER equal AS keep_id,
    count(*) OVER equal AS group_size,
    row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
    sha256(content) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
WINDOW equal AS (PARTITION BY content)
