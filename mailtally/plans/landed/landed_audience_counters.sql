WITH metrics AS {{metric_pages_ingest}},
members AS (
    SELECT *, {{consent_instant}} AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Bangkok' AS shop_time
    FROM {{member_pages_ingest}}
),
lists AS (
    SELECT
        run_date,
        coalesce(profile_count, count(profile_id)) AS size,
        count(*) FILTER (consent = 'SUBSCRIBED' AND shop_time < run_date) AS existing
    FROM {{segment_pages_ingest}}
    LEFT JOIN members USING (run_date, segment_id)
    WHERE name = 'All Subscribers Segment'
        AND run_date IN (SELECT run_date FROM metrics WHERE name = 'Subscribed to List')
    GROUP BY run_date, segment_id, profile_count
),
unsubscribed AS (
    SELECT run_date, count(*) AS people
    FROM {{profile_pages_ingest}}
    WHERE consent = 'UNSUBSCRIBED'
        AND run_date IN (SELECT run_date FROM metrics WHERE name = 'Unsubscribed from List')
    GROUP BY run_date
)
SELECT
    run_date,
    coalesce(max(people), 0) AS unsubscribed_count,
    coalesce(sum(size), 0)::BIGINT AS subscriber_count,
    coalesce(sum(size - existing), 0)::BIGINT AS new_subscriber_count
FROM (SELECT DISTINCT run_date FROM metric_pages)
LEFT JOIN unsubscribed USING (run_date)
LEFT JOIN lists USING (run_date)
GROUP BY run_date
