WITH listed AS (
    SELECT *
    FROM {{profile_pages_ingest}}
    WHERE run_date > DATE '2024-04-29'
    QUALIFY row_number() OVER (
        PARTITION BY profile_id ORDER BY run_date DESC, response_id DESC, item_no DESC
    ) = 1
)
SELECT
    l.profile_id,
    s.email,
    l.title,
    l.consent,
    l.consent_timestamp,
    CASE
        WHEN s.profile_id IS NULL THEN 'inserted'
        WHEN l.title IS DISTINCT FROM s.title
            OR l.consent IS DISTINCT FROM s.consent
            OR l.consent_timestamp IS DISTINCT FROM s.consent_timestamp THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM listed AS l
LEFT JOIN profile_snapshot AS s ON s.profile_id = l.profile_id
UNION ALL
SELECT profile_id, email, title, consent, consent_timestamp, 'not_listed'
FROM profile_snapshot
ANTI JOIN listed USING (profile_id)
