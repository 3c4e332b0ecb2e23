SELECT
    segment_id,
    count(profile_id) AS members,
    profile_count - members AS count_gap,
    coalesce(profile_count, members) AS subscriber_count,
    count(*) FILTER (status = 'existing') AS existing_subscribers,
    subscriber_count - existing_subscribers AS new_subscriber_count
FROM segment_catalog
LEFT JOIN {{member_standing}} USING (segment_id)
GROUP BY segment_id, profile_count
