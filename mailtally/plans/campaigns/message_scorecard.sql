WITH owned AS (
    SELECT
        * EXCLUDE (message),
        CASE
            WHEN name IN ('Received Email', 'Opened Email', 'Clicked Email') THEN message
            WHEN name IN ('Active on Site', 'Viewed Product', 'Placed Order')
                THEN attributed_message
        END AS message,
        CASE WHEN profile_id IS NOT NULL THEN (metric_id, month, profile_id) END AS person
    FROM {{period_events}}
)
SELECT
    message,
    count(*) FILTER (name = 'Received Email') AS delivered,
    count(DISTINCT person) FILTER (name = 'Opened Email') AS opened,
    count(DISTINCT person) FILTER (name = 'Clicked Email') AS clicked,
    count(DISTINCT person) FILTER (name = 'Active on Site') AS active,
    count(DISTINCT person) FILTER (name = 'Viewed Product') AS viewed,
    coalesce(sum(value) FILTER (name = 'Placed Order'), 0)::DECIMAL(28, 2) AS revenue,
    if(delivered = 0, 0, opened / delivered * 100) AS open_rate,
    if(delivered = 0, 0, clicked / delivered * 100) AS click_rate,
    if(delivered = 0, 0, active / delivered * 100) AS active_rate,
    if(delivered = 0, 0, viewed / delivered * 100) AS viewed_rate,
    if(delivered = 0, 0, revenue::DOUBLE / delivered) AS revenue_per_email
FROM owned
WHERE message <> ''
GROUP BY message
