-- Every landed response: what it asked for, why it is bad if it is, and the length of its list.
WITH responses AS (
    SELECT 'metric_pages' AS source, * FROM metric_pages
    UNION ALL BY NAME
    SELECT 'profile_pages' AS source, * FROM profile_pages
    UNION ALL BY NAME
    SELECT 'segment_pages' AS source, * FROM segment_pages
    UNION ALL BY NAME
    SELECT 'aggregate_responses' AS source, * FROM aggregate_responses
    UNION ALL BY NAME
    SELECT 'timeline_pages' AS source, * FROM timeline_pages
)
SELECT
    source,
    response_id,
    run_date,
    dense_rank() OVER (
        ORDER BY
            source, run_date, segment_id, crawl_id, page_link,
            metric_id, request, measurement, by_fields
    ) AS ask,
    responses.fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    body,
    reason,
    source = 'segment_pages' AND segment_id IS NOT NULL AS is_detail,
    json_array_length(
        {{document}}, if(source = 'aggregate_responses', '$.data.attributes.data', '$.data')
    )::BIGINT AS list_length
FROM responses
LEFT JOIN {{landed_response_quarantine}} USING (source, response_id)
