WITH parted AS (
    SELECT *, message = 'msg_0' AS in_focus
    FROM (SELECT 'whole' AS part)
    LEFT JOIN {{period_events}} ON true
)
SELECT * EXCLUDE (part)
FROM {{counters_by_part}}
