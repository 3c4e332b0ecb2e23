-- Every membership once, with the member's standing as a subscriber.
SELECT
    segment_id,
    m.profile_id,
    CASE
        WHEN p.profile_id IS NULL THEN 'no_profile'
        WHEN consent IS DISTINCT FROM 'SUBSCRIBED' THEN 'not_subscribed'
        WHEN t.status <> 'valid' THEN 'no_valid_time'
        WHEN before_cutoff THEN 'existing'
        ELSE 'new'
    END AS status,
    email
FROM (SELECT DISTINCT * FROM segment_members) AS m
LEFT JOIN profile_snapshot AS p ON p.profile_id = m.profile_id
LEFT JOIN {{consent_times_local}} AS t ON t.profile_id = m.profile_id
