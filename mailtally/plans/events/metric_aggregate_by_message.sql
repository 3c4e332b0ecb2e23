SELECT
    metric_id,
    message,
    month,
    count(*) AS event_count,
    count(DISTINCT profile_id) AS unique_count,
    coalesce(sum(value), 0)::DECIMAL(28, 2) AS sum_value
FROM {{period_events}}
GROUP BY ALL
