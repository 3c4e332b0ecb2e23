WITH batch AS {{daily_report}}
SELECT *
FROM {{history_with_batch}}
