WITH listed AS (SELECT name FROM {{metric_names}})
SELECT
    (
        SELECT count(*)
        FROM profile_snapshot
        WHERE consent = 'UNSUBSCRIBED' AND 'Unsubscribed from List' IN (FROM listed)
    ) AS unsubscribed_count,
    coalesce(sum(subscriber_count), 0)::BIGINT AS subscriber_count,
    coalesce(sum(new_subscriber_count), 0)::BIGINT AS new_subscriber_count
FROM {{segment_subscriber_counts}}
JOIN segment_catalog USING (segment_id)
WHERE name = 'All Subscribers Segment' AND 'Subscribed to List' IN (FROM listed)
