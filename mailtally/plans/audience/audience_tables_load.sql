SELECT
    segment_id,
    count(*) AS members,
    count(profile_snapshot.profile_id) AS with_profile,
    count(*) FILTER (consent = 'SUBSCRIBED') AS subscribed,
    count(*) FILTER (consent = 'UNSUBSCRIBED') AS unsubscribed
FROM (SELECT DISTINCT * FROM segment_members)
LEFT JOIN profile_snapshot USING (profile_id)
GROUP BY ALL
