WITH paired AS (
    SELECT
        o.event_id,
        o.attributed_message,
        coalesce(c.message, '') AS clicked_message,
        o.value
    FROM (SELECT * FROM {{period_events}} WHERE name = 'Placed Order') AS o
    LEFT JOIN (SELECT * FROM {{named_events}} WHERE name = 'Clicked Email' AND message <> '') AS c
        ON c.profile_id = o.profile_id
            AND c.event_time BETWEEN o.event_time - INTERVAL 120 HOUR AND o.event_time
    QUALIFY row_number() OVER (
        PARTITION BY o.event_id ORDER BY c.event_time DESC, c.event_id DESC
    ) = 1
)
SELECT
    *,
    CASE
        WHEN attributed_message = '' AND clicked_message = '' THEN 'neither'
        WHEN attributed_message = '' THEN 'click_only'
        WHEN clicked_message = '' THEN 'platform_only'
        WHEN attributed_message = clicked_message THEN 'same'
        ELSE 'different'
    END AS verdict
FROM paired
