SELECT
    coalesce(regexp_extract({{normal_address}}, '@([^@]*)$', 1), '') AS domain,
    count(*) FILTER (name = 'Received Email') AS delivered,
    count(*) FILTER (name = 'Bounced Email') AS bounced,
    count(*) FILTER (name = 'Marked Email as Spam') AS spam,
    count(*) FILTER (name = 'Dropped Email') AS dropped,
    delivered / count(*) * 100 AS delivery_rate,
    bounced / count(*) * 100 AS bounce_rate,
    spam / count(*) * 100 AS spam_rate
FROM {{period_events}}
LEFT JOIN profile_snapshot USING (profile_id)
WHERE name IN ('Received Email', 'Bounced Email', 'Marked Email as Spam', 'Dropped Email')
GROUP BY domain
