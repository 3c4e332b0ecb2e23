WITH lifetime AS (
    SELECT
        *,
        max(event_time) FILTER (name IN ('Opened Email', 'Clicked Email'))
            OVER (PARTITION BY profile_id) AS last_engaged
    FROM {{named_events}}
    WHERE event_time < TIMESTAMP '2024-04-30'
)
SELECT
    profile_id,
    count(*) FILTER (name = 'Received Email') AS deliveries,
    count(*) FILTER (name = 'Opened Email') AS opens,
    count(*) FILTER (name = 'Clicked Email') AS clicks,
    count(*) FILTER (name = 'Placed Order') AS orders,
    coalesce(sum(value) FILTER (name = 'Placed Order'), 0)::DECIMAL(28, 2) AS revenue,
    last_engaged,
    count(*) FILTER (name = 'Received Email' AND coalesce(event_time > last_engaged, true))
        AS deliveries_since_engaged
FROM profile_snapshot
LEFT JOIN lifetime USING (profile_id)
GROUP BY profile_id, last_engaged
