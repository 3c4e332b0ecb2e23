WITH earned AS (
    SELECT
        month,
        attributed_message,
        count(*) AS orders,
        coalesce(sum(value), 0)::DECIMAL(28, 2) AS revenue,
        (sum(revenue) OVER (PARTITION BY month))::DOUBLE AS month_revenue
    FROM {{period_events}}
    WHERE name = 'Placed Order' AND attributed_message <> ''
    GROUP BY month, attributed_message
)
SELECT
    month,
    (row_number() OVER best_first)::INTEGER AS place,
    attributed_message,
    orders,
    revenue,
    if(month_revenue = 0, 0, revenue::DOUBLE / month_revenue * 100) AS revenue_share
FROM earned
WINDOW best_first AS (PARTITION BY month ORDER BY revenue DESC, attributed_message)
QUALIFY place <= 10
