WITH RECURSIVE kept AS (
    SELECT * EXCLUDE (body), nullif({{document}} ->> '$.links.next', '') AS next_link
    FROM profile_pages
    WHERE json_type({{document}}, '$.data') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY crawl_id, page_link ORDER BY response_id DESC) = 1
),
walk AS (
    SELECT response_id, crawl_id, next_link, [response_id] AS trail
    FROM kept
    WHERE page_link IS NULL
    UNION ALL
    SELECT kept.response_id, kept.crawl_id, kept.next_link, list_append(trail, kept.response_id)
    FROM walk
    JOIN kept ON kept.crawl_id = walk.crawl_id AND kept.page_link = walk.next_link
    WHERE NOT list_contains(trail, kept.response_id)
)
SELECT
    response_id,
    kept.crawl_id,
    len(trail)::INTEGER AS page_no,
    kept.crawl_id IN (SELECT crawl_id FROM walk WHERE next_link IS NULL) AS crawl_complete
FROM kept
LEFT JOIN walk USING (response_id)
