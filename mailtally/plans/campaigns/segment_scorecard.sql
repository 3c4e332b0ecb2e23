SELECT
    segment_id,
    count(DISTINCT profile_id) AS members,
    count(*) FILTER (e.name = 'Received Email') AS delivered,
    count(DISTINCT (metric_id, message, month, profile_id))
        FILTER (e.name = 'Opened Email') AS opened,
    count(DISTINCT (metric_id, message, month, profile_id))
        FILTER (e.name = 'Clicked Email') AS clicked,
    coalesce(
        sum(value) FILTER (e.name = 'Placed Order' AND attributed_message <> ''), 0
    )::DECIMAL(28, 2) AS revenue,
    if(delivered = 0, 0, opened / delivered * 100) AS open_rate,
    if(delivered = 0, 0, clicked / delivered * 100) AS click_rate,
    if(delivered = 0, 0, revenue::DOUBLE / delivered) AS revenue_per_email
FROM segment_catalog
LEFT JOIN (SELECT DISTINCT * FROM segment_members) USING (segment_id)
LEFT JOIN {{period_events}} AS e USING (profile_id)
GROUP BY segment_id
