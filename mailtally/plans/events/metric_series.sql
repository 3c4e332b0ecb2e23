WITH monthly AS {{metric_aggregate_by_message}},
spine AS (
    SELECT metric_id, message, unnest((SELECT list(month) FROM {{period_months}})) AS month
    FROM (SELECT DISTINCT metric_id, message FROM monthly)
)
SELECT
    metric_id,
    message,
    list(coalesce(event_count, 0) ORDER BY month) AS count_series,
    list(coalesce(unique_count, 0) ORDER BY month) AS unique_series,
    list(coalesce(sum_value, 0) ORDER BY month) AS value_series,
    sum(event_count)::BIGINT AS count_total,
    sum(unique_count)::BIGINT AS unique_total,
    sum(sum_value)::DECIMAL(28, 2) AS value_total
FROM spine
LEFT JOIN monthly USING (metric_id, message, month)
GROUP BY ALL
