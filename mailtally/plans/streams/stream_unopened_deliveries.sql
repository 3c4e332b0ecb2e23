SELECT event_id, profile_id, message, event_time
FROM {{period_events}} AS delivery
WHERE name = 'Received Email'
    AND profile_id IS NOT NULL
    AND message <> ''
    AND NOT EXISTS (
        FROM {{named_events}} AS opening
        WHERE opening.name = 'Opened Email'
            AND opening.profile_id = delivery.profile_id
            AND opening.message = delivery.message
            AND opening.event_time >= delivery.event_time
            AND opening.event_time <= delivery.event_time + INTERVAL 72 HOUR
    )
