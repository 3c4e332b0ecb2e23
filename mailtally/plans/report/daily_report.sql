WITH counters AS (SELECT DATE '2024-04-29' AS run_date, * FROM {{report_counters}})
SELECT *
FROM {{report_of_counters}}
