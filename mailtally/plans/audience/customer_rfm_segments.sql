WITH buyers AS (
    SELECT
        profile_id,
        (DATE '2024-04-30' - 1 - max(event_time)::DATE)::INTEGER AS recency_days,
        count(*) AS orders,
        coalesce(sum(value), 0)::DECIMAL(28, 2) AS revenue
    FROM {{period_events}}
    WHERE name = 'Placed Order' AND profile_id IS NOT NULL
    GROUP BY profile_id
),
ranked AS (
    SELECT
        *,
        count(*) OVER () AS everyone,
        rank() OVER (ORDER BY recency_days DESC) - 1 AS less_recent,
        rank() OVER (ORDER BY orders) - 1 AS less_frequent,
        rank() OVER (ORDER BY revenue) - 1 AS less_spent
    FROM buyers
)
SELECT
    profile_id,
    recency_days,
    orders,
    revenue,
    (1 + 5 * less_recent // everyone)::INTEGER AS recency_score,
    (1 + 5 * less_frequent // everyone)::INTEGER AS frequency_score,
    (1 + 5 * less_spent // everyone)::INTEGER AS monetary_score,
    concat(recency_score, frequency_score, monetary_score) AS segment
FROM ranked
