SELECT
    profile_id,
    consent_time AS unsubscribed_at,
    count(*) AS deliveries,
    min(event_time) AS first_delivery,
    max(event_time) AS last_delivery
FROM profile_snapshot
JOIN {{consent_times_local}} USING (profile_id)
JOIN {{named_events}} USING (profile_id)
WHERE consent = 'UNSUBSCRIBED' AND name = 'Received Email' AND event_time > consent_time
GROUP BY ALL
