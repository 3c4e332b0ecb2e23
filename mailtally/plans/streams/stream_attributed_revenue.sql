SELECT
    metric_id,
    attributed_message,
    attributed_flow,
    month,
    count(*) AS orders,
    count(DISTINCT profile_id) AS buyers,
    coalesce(sum(value), 0)::DECIMAL(28, 2) AS revenue
FROM {{period_events}}
WHERE name = 'Placed Order' AND attributed_message <> ''
GROUP BY ALL
