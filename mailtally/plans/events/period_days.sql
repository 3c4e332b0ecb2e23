-- The days of the reporting period.
SELECT start::DATE AS day
FROM range(TIMESTAMP '2023-12-01', TIMESTAMP '2024-04-30', INTERVAL 1 DAY) AS days (start)
