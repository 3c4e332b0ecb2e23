-- One row per person, message and step of the funnel that they reached.
WITH touches AS (SELECT * FROM {{period_events}} WHERE profile_id IS NOT NULL),
step_1 AS (
    SELECT 1 AS step, profile_id, message, min(event_time) AS reached
    FROM touches
    WHERE name = 'Received Email' AND message <> ''
    GROUP BY profile_id, message
),
step_2 AS (
    SELECT 2, profile_id, message, min(event_time) AS reached
    FROM step_1
    JOIN touches USING (profile_id, message)
    WHERE name = 'Opened Email' AND event_time >= step_1.reached
    GROUP BY profile_id, message
),
step_3 AS (
    SELECT 3, profile_id, message, min(event_time) AS reached
    FROM step_2
    JOIN touches USING (profile_id, message)
    WHERE name = 'Clicked Email' AND event_time >= step_2.reached
    GROUP BY profile_id, message
),
step_4 AS (
    SELECT 4, profile_id, step_3.message, min(event_time) AS reached
    FROM step_3
    JOIN touches USING (profile_id)
    WHERE name = 'Placed Order'
        AND attributed_message = step_3.message
        AND event_time >= step_3.reached
    GROUP BY profile_id, step_3.message
)
FROM step_1 UNION ALL FROM step_2 UNION ALL FROM step_3 UNION ALL FROM step_4
