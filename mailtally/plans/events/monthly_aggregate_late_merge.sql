SELECT
    metric_id,
    flow,
    month,
    count(*) AS event_count,
    count(DISTINCT profile_id) AS unique_count,
    coalesce(sum(value), 0)::DECIMAL(28, 2) AS sum_value,
    date_trunc('month', max(recorded_at))::DATE AS last_load
FROM {{period_events}}
GROUP BY ALL
