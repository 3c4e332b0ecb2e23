WITH sends AS (
    SELECT flow, event_time::DATE AS sent_on, name
    FROM {{period_events}}
    WHERE name IN ('Received Email', 'Bounced Email', 'Marked Email as Spam', 'Dropped Email')
),
spine AS (
    SELECT flow, unnest((SELECT list(day) FROM {{period_days}})) AS day
    FROM (SELECT DISTINCT flow FROM sends)
)
SELECT
    spine.flow,
    day,
    count(*) FILTER (name = 'Received Email') AS delivered,
    count(*) FILTER (name = 'Bounced Email') AS bounced,
    count(*) FILTER (name = 'Marked Email as Spam') AS spam,
    count(*) FILTER (name = 'Dropped Email') AS dropped,
    if(count(name) = 0, 0, delivered / count(name) * 100) AS delivery_rate,
    if(count(name) = 0, 0, bounced / count(name) * 100) AS bounce_rate
FROM spine
LEFT JOIN sends ON sends.flow = spine.flow AND sent_on BETWEEN day - 6 AND day
GROUP BY spine.flow, day
