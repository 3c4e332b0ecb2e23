SELECT
    date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (name = 'Received Email') AS delivered,
    count(*) FILTER (name = 'Bounced Email') AS bounced,
    count(*) FILTER (name = 'Marked Email as Spam') AS spam,
    count(*) FILTER (name = 'Dropped Email') AS dropped,
    bounced / count(*) * 100 AS bounce_rate,
    count(*) >= 20 AND bounced * 20 > count(*) AS alert
FROM {{named_events}}
WHERE name IN ('Received Email', 'Bounced Email', 'Marked Email as Spam', 'Dropped Email')
    AND event_time IS NOT NULL
GROUP BY hour_start
