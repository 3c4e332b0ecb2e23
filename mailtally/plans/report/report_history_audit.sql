WITH stored AS (
    SELECT * REPLACE (coalesce(date, '') AS date, coalesce(title, '') AS title) FROM report_history
),
present AS (
    SELECT
        date,
        title,
        {{keyed_day}} AS day,
        count(*) AS row_count,
        count(DISTINCT stored) AS version_count
    FROM stored
    GROUP BY date, title
),
expected AS (
    SELECT strftime(day, '%m-%d-%Y') AS date, unnest(['Active on Site', 'Viewed Product']) AS title
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM present)
)
SELECT
    date,
    title,
    CASE WHEN day IS NULL THEN 'bad_key' WHEN version_count > 1 THEN 'conflict' ELSE 'duplicate' END
        AS problem,
    row_count,
    version_count
FROM present
WHERE day IS NULL OR row_count > 1
UNION ALL
SELECT date, title, 'missing', 0, 0
FROM expected
ANTI JOIN present USING (date, title)
