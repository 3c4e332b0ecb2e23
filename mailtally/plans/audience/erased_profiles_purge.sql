WITH known AS (
    SELECT profile_id FROM segment_members
    UNION
    SELECT profile_id
    FROM email_events
    WHERE recorded_at < TIMESTAMP '2024-04-29' AT TIME ZONE 'Asia/Bangkok'
)
SELECT
    profile_id,
    (SELECT count(*) FROM email_events e WHERE e.profile_id = known.profile_id) AS event_rows,
    (SELECT count(*) FROM segment_members m WHERE m.profile_id = known.profile_id) AS member_rows,
    (SELECT count(*) FROM {{landed_people}} p WHERE p.profile_id = known.profile_id) AS page_items
FROM known
ANTI JOIN profile_snapshot USING (profile_id)
WHERE profile_id IS NOT NULL
