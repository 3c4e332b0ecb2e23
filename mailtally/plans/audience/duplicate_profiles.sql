SELECT
    address,
    count(*) AS profile_total,
    first(profile_id ORDER BY created NULLS LAST, profile_id) AS oldest_profile_id,
    list_has_all(list(consent), ['SUBSCRIBED', 'UNSUBSCRIBED']) AS consent_conflict
FROM (SELECT *, {{normal_address}} AS address FROM profile_snapshot)
WHERE address <> ''
GROUP BY address
HAVING count(*) > 1
