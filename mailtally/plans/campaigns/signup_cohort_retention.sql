WITH touches AS (SELECT * FROM {{period_events}} WHERE profile_id IS NOT NULL),
spine AS (
    SELECT profile_id, cohort, unnest((SELECT list(month) FROM {{period_months}})) AS month
    FROM (
        SELECT profile_id, min(month) AS cohort
        FROM touches
        WHERE name = 'Subscribed to List'
        GROUP BY profile_id
    )
)
SELECT
    cohort,
    month,
    count(DISTINCT profile_id) AS cohort_size,
    count(DISTINCT profile_id) FILTER (name IN ('Opened Email', 'Clicked Email')) AS engaged,
    count(DISTINCT profile_id) FILTER (name = 'Placed Order') AS buyers,
    coalesce(sum(value) FILTER (name = 'Placed Order'), 0)::DECIMAL(28, 2) AS revenue,
    engaged / cohort_size * 100 AS retention
FROM spine
LEFT JOIN touches USING (profile_id, month)
WHERE month >= cohort
GROUP BY cohort, month
