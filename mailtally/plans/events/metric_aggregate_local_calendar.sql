WITH by_grain AS (
    SELECT
        *,
        event_time AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Bangkok' AS local_time,
        unnest(['day', 'week', 'month']) AS grain
    FROM {{named_events}}
    WHERE event_time IS NOT NULL
)
SELECT
    metric_id,
    grain,
    date_trunc(grain, local_time)::DATE AS bucket,
    count(*) AS event_count,
    count(DISTINCT profile_id) AS unique_count,
    coalesce(sum(value), 0)::DECIMAL(28, 2) AS sum_value
FROM by_grain
GROUP BY ALL
