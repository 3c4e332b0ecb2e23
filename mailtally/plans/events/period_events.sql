-- The events of the reporting period, with their month.
SELECT *, date_trunc('month', event_time)::DATE AS month
FROM {{named_events}}
WHERE event_time >= TIMESTAMP '2023-12-01' AND event_time < TIMESTAMP '2024-04-30'
