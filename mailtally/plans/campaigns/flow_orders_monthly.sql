SELECT
    flow,
    month,
    count(*) AS orders,
    coalesce(sum(value), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(value) FILTER (attributed_message <> ''), 0)::DECIMAL(28, 2) AS attributed_revenue,
    revenue::DOUBLE / count(*) AS average_order_value
FROM {{period_events}}
WHERE name = 'Placed Order'
GROUP BY flow, month
