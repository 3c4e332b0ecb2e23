WITH responses (source, path, kind, response_id, fetched_at, body) AS (
    SELECT 'metric_pages', '$.data', 'ARRAY', response_id, fetched_at, body
    FROM metric_pages
    UNION ALL
    SELECT 'aggregate_responses', '$.data.attributes.data', 'ARRAY', response_id, fetched_at, body
    FROM aggregate_responses
    UNION ALL
    SELECT 'profile_pages', '$.data', 'ARRAY', response_id, fetched_at, body
    FROM profile_pages
    UNION ALL
    SELECT 'segment_pages', '$.data', 'ARRAY', response_id, fetched_at, body
    FROM segment_pages
    WHERE segment_id IS NULL
    UNION ALL
    SELECT 'segment_pages', '$.data.attributes', 'OBJECT', response_id, fetched_at, body
    FROM segment_pages
    WHERE segment_id IS NOT NULL
    UNION ALL
    SELECT 'timeline_pages', '$.data', 'ARRAY', response_id, fetched_at, body
    FROM timeline_pages
)
SELECT
    source,
    response_id,
    fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
        WHEN NOT json_valid(body) THEN 'malformed'
        ELSE 'no_data'
    END AS reason
FROM responses
WHERE json_type({{document}}, path) IS DISTINCT FROM kind
