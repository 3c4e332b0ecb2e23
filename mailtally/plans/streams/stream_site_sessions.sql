WITH activity AS (
    SELECT
        *,
        event_time - lag(event_time) OVER (PARTITION BY profile_id ORDER BY event_time, event_id)
            AS pause
    FROM {{named_events}}
    WHERE name IN ('Active on Site', 'Viewed Product', 'Placed Order')
        AND profile_id IS NOT NULL
        AND event_time IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY profile_id ORDER BY event_time, event_id) AS session_no
    FROM activity
)
SELECT
    profile_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (name = 'Placed Order') AS orders,
    coalesce(sum(value) FILTER (name = 'Placed Order'), 0)::DECIMAL(28, 2) AS revenue,
    first(attributed_message ORDER BY event_time, event_id) AS attributed_message
FROM numbered
GROUP BY profile_id, session_no
