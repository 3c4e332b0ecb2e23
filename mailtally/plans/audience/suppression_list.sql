WITH flagged AS (
    SELECT
        profile_id,
        bool_or(name = 'Bounced Email' AND bounce_type = 'Hard') AS has_bounce,
        bool_or(name = 'Marked Email as Spam') AS has_complaint
    FROM {{named_events}}
    WHERE profile_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    profile_id,
    email,
    coalesce(consent = 'UNSUBSCRIBED', false) AS unsubscribed,
    coalesce(has_bounce, false) AS hard_bounced,
    coalesce(has_complaint, false) AS complained
FROM profile_snapshot
FULL JOIN flagged USING (profile_id)
WHERE unsubscribed OR hard_bounced OR complained
