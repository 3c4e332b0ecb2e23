WITH lagged AS (
    SELECT *, epoch_us(recorded_at) - epoch_us(event_time) AS lag_us FROM email_events
)
SELECT
    (recorded_at AT TIME ZONE 'UTC')::DATE AS recorded_day,
    metric_id,
    count(*) AS row_count,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT event_id) FILTER (event_time IS NULL) AS no_time,
    count(DISTINCT event_id) FILTER (profile_id IS NULL) AS no_profile,
    count(DISTINCT event_id) FILTER (lag_us > 86400000000) AS late,
    count(DISTINCT event_id) FILTER (lag_us < 0) AS early,
    floor(max(lag_us) / 1000000)::BIGINT AS max_lag_seconds
FROM lagged
GROUP BY ALL
