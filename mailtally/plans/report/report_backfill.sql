WITH parted AS (
    SELECT *, day AS part, message = 'msg_0' AS in_focus
    FROM {{period_days}}
    LEFT JOIN {{period_events}}
        ON recorded_at < (day + TIME '23:57') AT TIME ZONE 'Asia/Bangkok' AT TIME ZONE 'UTC'
),
counters AS (
    SELECT
        *,
        part AS run_date,
        NULL::BIGINT AS unsubscribed_count,
        NULL::BIGINT AS subscriber_count,
        NULL::BIGINT AS new_subscriber_count
    FROM {{counters_by_part}}
)
SELECT * REPLACE (NULL::DOUBLE AS unsubscribed_rate)
FROM {{report_of_counters}}
