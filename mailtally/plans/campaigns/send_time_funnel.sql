WITH timed AS (
    SELECT
        step,
        min(reached) OVER (PARTITION BY profile_id, message)
            AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Bangkok' AS arrived
    FROM {{funnel_steps}}
)
SELECT
    isodow(arrived)::INTEGER AS weekday,
    hour(arrived)::INTEGER AS hour,
    count(*) FILTER (step = 1) AS received,
    count(*) FILTER (step = 2) AS opened,
    count(*) FILTER (step = 3) AS clicked,
    count(*) FILTER (step = 4) AS ordered,
    opened / received * 100 AS open_rate
FROM timed
GROUP BY weekday, hour
