WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY metric_id, profile_id) AS flows
    FROM (
        SELECT DISTINCT metric_id, flow, profile_id
        FROM {{period_events}}
        WHERE profile_id IS NOT NULL
    )
)
SELECT
    metric_id,
    flow,
    count(*) AS people,
    count(*) FILTER (flows = 1) AS exclusive_people,
    exclusive_people / people * 100 AS exclusive_share
FROM seen
GROUP BY metric_id, flow
