WITH staged AS (SELECT DISTINCT * FROM report_batches),
refused AS (
    SELECT batch_id
    FROM staged
    WHERE date IS NOT NULL AND title IS NOT NULL
    GROUP BY batch_id, date, title
    HAVING count(*) > 1
),
batch AS (
    SELECT * EXCLUDE (batch_id)
    FROM staged
    WHERE batch_id NOT IN (FROM refused)
    QUALIFY date IS NULL
        OR title IS NULL
        OR batch_id = max(batch_id) OVER (PARTITION BY date, title)
)
SELECT *
FROM {{history_with_batch}}
