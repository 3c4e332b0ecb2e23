SELECT
    metric_id,
    bounce_type,
    month,
    count(*) AS bounces,
    count(DISTINCT profile_id) AS people,
    count(*) / sum(count(*)) OVER (PARTITION BY metric_id, month) * 100 AS share
FROM {{period_events}}
WHERE name = 'Bounced Email'
GROUP BY metric_id, bounce_type, month
