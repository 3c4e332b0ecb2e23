SELECT
    message,
    count(*) FILTER (step = 1) AS received,
    count(*) FILTER (step = 2) AS opened,
    count(*) FILTER (step = 3) AS clicked,
    count(*) FILTER (step = 4) AS ordered
FROM {{funnel_steps}}
GROUP BY message
