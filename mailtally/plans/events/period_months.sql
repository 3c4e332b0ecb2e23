-- The first days of the reporting period's months.
SELECT DISTINCT date_trunc('month', day)::DATE AS month
FROM {{period_days}}
