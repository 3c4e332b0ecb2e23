SELECT *
FROM {{daily_report}}
