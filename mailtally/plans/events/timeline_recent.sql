SELECT
    (row_number() OVER (ORDER BY event_time DESC, event_id DESC))::INTEGER AS entry_no,
    event_id,
    metric_id,
    name AS metric_name,
    profile_id,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time_text
FROM {{named_events}}
WHERE event_time IS NOT NULL
QUALIFY entry_no <= 50
