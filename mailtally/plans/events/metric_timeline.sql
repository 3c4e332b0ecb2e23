WITH placed AS (
    SELECT *, row_number() OVER newest_first - 1 AS place
    FROM {{named_events}}
    WHERE event_time IS NOT NULL
    WINDOW newest_first AS (PARTITION BY metric_id ORDER BY event_time DESC, event_id DESC)
)
SELECT
    metric_id,
    place // 50 + 1 AS page_no,
    (place % 50 + 1)::INTEGER AS entry_no,
    count(*) OVER (PARTITION BY metric_id, place // 50) AS page_count,
    event_id,
    event_time,
    profile_id,
    conversion_count
FROM placed
