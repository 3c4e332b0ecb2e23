SELECT
    metric_id,
    (row_number() OVER newest_first)::INTEGER AS entry_no,
    event_id,
    event_time,
    profile_id,
    conversion_count
FROM {{named_events}}
WHERE event_time IS NOT NULL AND metric_id IN (SELECT metric_id FROM {{timeline_recent}})
WINDOW newest_first AS (PARTITION BY metric_id ORDER BY event_time DESC, event_id DESC)
QUALIFY entry_no <= 50
