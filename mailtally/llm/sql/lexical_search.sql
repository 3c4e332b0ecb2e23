WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
counts AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT
            is_item,
            id,
            unnest(regexp_extract_all(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
            )) AS term
        FROM texts
    )
    GROUP BY ALL
),
postings AS (
    SELECT
        id AS doc_id,
        term,
        tf,
        count(*) OVER (PARTITION BY term) AS df,
        sum(tf) OVER (PARTITION BY id) AS own_terms,
        sum(tf) OVER () AS all_terms,
        count(DISTINCT id) OVER () AS all_documents
    FROM counts
    WHERE NOT is_item
),
scores AS (
    SELECT
        items.id AS item_id,
        doc_id,
        sum(
            floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * postings.tf // (
                1000 * postings.tf + 20 * (50 + 50 * own_terms * all_documents // all_terms)
            ))
        )::BIGINT AS score
    FROM counts AS items
    JOIN postings USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT
    item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
