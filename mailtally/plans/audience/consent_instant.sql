-- The row's consent_timestamp on the UTC clock; null unless it is whole and real.
CASE
    WHEN consent_timestamp LIKE '0000%' OR NOT regexp_full_match(
        consent_timestamp,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
    ) THEN NULL
    WHEN regexp_matches(consent_timestamp, '(Z|[+-]\d\d:\d\d)$')
        THEN TRY_CAST(consent_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    ELSE TRY_CAST(consent_timestamp AS TIMESTAMP) AT TIME ZONE 'Asia/Bangkok' AT TIME ZONE 'UTC'
END
