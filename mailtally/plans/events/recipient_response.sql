WITH seen AS MATERIALIZED (
    SELECT DISTINCT name, flow, month, profile_id
    FROM {{period_events}}
    WHERE profile_id IS NOT NULL
),
mailed AS (SELECT flow, month, profile_id FROM seen WHERE name = 'Received Email'),
opened AS (SELECT flow, month, profile_id FROM seen WHERE name = 'Opened Email'),
clicked AS (SELECT flow, month, profile_id FROM seen WHERE name = 'Clicked Email'),
ordered AS (SELECT DISTINCT month, profile_id FROM seen WHERE name = 'Placed Order')
SELECT
    flow,
    month,
    count(*) AS recipients,
    count(opened.profile_id) AS openers,
    count(clicked.profile_id) AS clickers,
    count(ordered.profile_id) AS buyers,
    count(*) FILTER (
        coalesce(opened.profile_id, clicked.profile_id, ordered.profile_id) IS NULL
    ) AS silent,
    openers / recipients * 100 AS opener_share,
    clickers / recipients * 100 AS clicker_share,
    buyers / recipients * 100 AS buyer_share
FROM mailed
LEFT JOIN opened USING (flow, month, profile_id)
LEFT JOIN clicked USING (flow, month, profile_id)
LEFT JOIN ordered USING (month, profile_id)
GROUP BY flow, month
