SELECT
    metric_id,
    count(DISTINCT (message, month, profile_id)) AS summed_uniques,
    count(DISTINCT (message, profile_id)) AS message_uniques,
    count(DISTINCT (month, profile_id)) AS monthly_uniques,
    count(DISTINCT profile_id) AS people,
    summed_uniques / people AS overcount
FROM {{period_events}}
WHERE profile_id IS NOT NULL
GROUP BY metric_id
