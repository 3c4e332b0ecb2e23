SELECT
    event_id,
    event_time::DATE AS event_date,
    metric_id,
    name AS metric_name,
    * EXCLUDE (event_id, metric_id, name)
FROM {{named_events}}
WHERE event_time IS NOT NULL AND metric_id IN (SELECT metric_id FROM metric_catalog)
