WITH pages AS (
    SELECT run_date, 'metrics' AS request, {{document}} AS document FROM metric_pages
    UNION ALL
    SELECT run_date, 'segments', {{document}} FROM segment_pages WHERE segment_id IS NULL
),
answers (run_date, request, subject, fine) AS (
    SELECT
        run_date,
        request,
        '',
        json_type(document, '$.data') = 'ARRAY' AND coalesce(document ->> '$.links.next', '') = ''
    FROM pages
    UNION ALL
    SELECT run_date, 'detail', segment_id, json_type({{document}}, '$.data.attributes') = 'OBJECT'
    FROM segment_pages
    WHERE segment_id IS NOT NULL
    UNION ALL
    SELECT run_date, request, metric_id, json_type({{document}}, '$.data.attributes.data') = 'ARRAY'
    FROM aggregate_responses
    UNION ALL
    SELECT
        run_date,
        if(segment_id IS NULL, 'profiles', 'members'),
        coalesce(segment_id, ''),
        crawl_id IN (SELECT crawl_id FROM {{page_chain_walk}} WHERE crawl_complete)
    FROM profile_pages
),
landed AS (
    SELECT run_date, request, subject, count(*) AS landed, count(*) FILTER (fine) AS good
    FROM answers
    GROUP BY ALL
),
needed (run_date, request, subject) AS (
    SELECT run_date, unnest(['metrics', 'segments', 'profiles']), ''
    FROM (SELECT DISTINCT run_date FROM answers)
    UNION ALL
    SELECT run_date, unnest(['detail', 'members']), segment_id
    FROM {{segment_pages_ingest}}
    WHERE name = 'All Subscribers Segment'
    UNION ALL
    SELECT run_date, counter, metric_id
    FROM {{metric_pages_ingest}}
    JOIN {{counter_metrics}} USING (name)
),
judged AS (
    SELECT
        run_date,
        request,
        subject,
        needed.request IS NOT NULL AS required,
        coalesce(landed, 0) AS responses,
        CASE
            WHEN responses = 0 THEN 'missing'
            WHEN good >= if(request IN ('profiles', 'members'), responses, 1) THEN 'whole'
            ELSE 'broken'
        END AS status
    FROM needed
    FULL JOIN landed USING (run_date, request, subject)
)
SELECT *, bool_and(status = 'whole' OR NOT required) OVER (PARTITION BY run_date) AS run_complete
FROM judged
WHERE required OR request = 'members'
