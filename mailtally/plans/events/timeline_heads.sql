WITH heads AS (
    SELECT *, count(*) OVER (PARTITION BY metric_id) AS event_count
    FROM {{named_events}}
    WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY metric_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT
    metric_id,
    event_id AS head_event_id,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS head_time,
    event_count,
    least(event_count, 50) AS page_count,
    coalesce(conversion_count, 0) AS conversion_count,
    coalesce(heads.conversion_count, 0) / page_count * 100 AS conversion_rate
FROM heads
