WITH seen AS (
    SELECT *, lag(month) OVER (PARTITION BY metric_id, profile_id ORDER BY month) AS last_seen
    FROM (
        SELECT DISTINCT metric_id, month, profile_id
        FROM {{period_events}}
        WHERE profile_id IS NOT NULL
    )
)
SELECT
    metric_id,
    month,
    count(*) AS people,
    count(*) FILTER (last_seen IS NULL) AS first_time,
    count(*) FILTER (datediff('month', last_seen, month) = 1) AS retained,
    count(*) FILTER (datediff('month', last_seen, month) > 1) AS regained,
    (sum(first_time) OVER (PARTITION BY metric_id ORDER BY month))::BIGINT AS people_so_far
FROM seen
GROUP BY metric_id, month
