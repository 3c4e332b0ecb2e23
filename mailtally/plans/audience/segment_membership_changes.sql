WITH members AS (SELECT DISTINCT segment_id, run_date, profile_id FROM {{member_pages_ingest}}),
runs AS (
    SELECT *, lag(run_date) OVER (PARTITION BY segment_id ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT segment_id, run_date FROM members)
    QUALIFY previous_run IS NOT NULL
)
SELECT
    r.segment_id,
    r.run_date,
    profile_id,
    previous_run,
    CASE WHEN max(m.run_date) = r.run_date THEN 'appeared' ELSE 'vanished' END AS change
FROM runs AS r
JOIN members AS m ON m.segment_id = r.segment_id AND m.run_date IN (r.run_date, previous_run)
GROUP BY r.segment_id, r.run_date, profile_id, previous_run
HAVING count(*) = 1
