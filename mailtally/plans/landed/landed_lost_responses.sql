WITH RECURSIVE asked AS MATERIALIZED (
    SELECT
        source,
        response_id,
        run_date,
        reason,
        source = 'profile_pages' OR is_detail AS names_one_page,
        min(response_id) FILTER (reason IS NULL) OVER (PARTITION BY ask) AS first_good,
        CASE
            WHEN epoch_us(lead(fetched_at) OVER in_order) - epoch_us(fetched_at) BETWEEN 0 AND 1000
                THEN lead(response_id) OVER in_order
        END AS retry
    FROM {{checked_responses}}
    WINDOW in_order AS (PARTITION BY ask ORDER BY response_id)
),
made_good (source, response_id, good_id) AS (
    SELECT source, response_id, response_id FROM asked WHERE reason IS NULL
    UNION ALL
    SELECT asked.source, asked.response_id, good_id
    FROM asked
    JOIN made_good ON asked.source = made_good.source AND asked.retry = made_good.response_id
    WHERE reason IS NOT NULL
)
SELECT
    source,
    response_id,
    run_date,
    reason,
    if(names_one_page, first_good, good_id) AS recovered_by,
    recovered_by IS NULL AS lost
FROM asked
LEFT JOIN made_good USING (source, response_id)
WHERE reason IS NOT NULL
