-- Every event once, with its metric's name, '' for missing dimensions and times on the UTC clock.
SELECT
    event_id,
    metric_id,
    name,
    profile_id,
    event_time AT TIME ZONE 'UTC' AS event_time,
    coalesce(message, '') AS message,
    coalesce(attributed_message, '') AS attributed_message,
    coalesce(attributed_flow, '') AS attributed_flow,
    coalesce(flow, '') AS flow,
    coalesce(bounce_type, '') AS bounce_type,
    value,
    conversion_count,
    recorded_at AT TIME ZONE 'UTC' AS recorded_at
FROM (SELECT DISTINCT * FROM email_events)
LEFT JOIN {{metric_names}} USING (metric_id)
