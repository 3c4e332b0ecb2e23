WITH parsed AS (
    SELECT
        *,
        {{consent_instant}} AS consent_time,
        consent_time AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Bangkok' AS shop_time
    FROM profile_snapshot
)
SELECT
    profile_id,
    CASE
        WHEN consent_timestamp IS NULL THEN 'missing'
        WHEN consent_time IS NULL THEN 'invalid'
        ELSE 'valid'
    END AS status,
    consent_time,
    strftime(shop_time, '%Y-%m-%d %H:%M:%S') AS local_time,
    shop_time < TIMESTAMP '2024-04-29' AS before_cutoff
FROM parsed
