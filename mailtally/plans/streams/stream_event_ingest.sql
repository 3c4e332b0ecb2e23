SELECT
    recorded_at::DATE AS recorded_day,
    metric_id,
    count(*) AS stored_rows,
    coalesce(sum(value), 0)::DECIMAL(28, 2) AS sum_value
FROM {{named_events}}
GROUP BY ALL
