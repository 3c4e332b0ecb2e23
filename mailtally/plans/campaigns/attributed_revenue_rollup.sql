SELECT
    CASE grouping(e.attributed_flow, e.attributed_message, e.month)
        WHEN 0 THEN 'month'
        WHEN 1 THEN 'message'
        WHEN 3 THEN 'flow'
        ELSE 'total'
    END AS level,
    coalesce(e.attributed_flow, '') AS attributed_flow,
    coalesce(e.attributed_message, '') AS attributed_message,
    coalesce(strftime(e.month, '%Y-%m'), '') AS month,
    count(*) AS orders,
    count(DISTINCT profile_id) AS buyers,
    coalesce(sum(value), 0)::DECIMAL(28, 2) AS revenue
FROM {{period_events}} AS e
WHERE name = 'Placed Order' AND e.attributed_message <> ''
GROUP BY ROLLUP (e.attributed_flow, e.attributed_message, e.month)
