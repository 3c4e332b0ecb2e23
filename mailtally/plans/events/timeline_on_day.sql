WITH so_far AS (
    FROM {{named_events}}
    WHERE (event_time AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Bangkok')::DATE <= DATE '2024-04-29'
)
SELECT
    metric_id,
    (row_number() OVER newest_first)::INTEGER AS entry_no,
    event_id,
    event_time,
    profile_id,
    conversion_count
FROM so_far
WHERE metric_id IN (SELECT metric_id FROM so_far ORDER BY event_time DESC, event_id DESC LIMIT 50)
WINDOW newest_first AS (PARTITION BY metric_id ORDER BY event_time DESC, event_id DESC)
QUALIFY entry_no <= 50
