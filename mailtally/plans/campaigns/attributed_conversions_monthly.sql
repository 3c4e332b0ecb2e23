SELECT
    metric_id,
    attributed_message,
    month,
    name AS title,
    count(*) AS event_count,
    count(DISTINCT profile_id) AS people
FROM {{period_events}}
WHERE name IN ('Active on Site', 'Viewed Product') AND attributed_message <> ''
GROUP BY ALL
