WITH daily AS (
    SELECT
        day,
        count(DISTINCT profile_id) FILTER (name = 'Subscribed to List') AS joined,
        count(DISTINCT profile_id) FILTER (name = 'Unsubscribed from List') AS departed,
        joined - departed AS net
    FROM {{period_days}}
    LEFT JOIN {{named_events}}
        ON (event_time AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Bangkok')::DATE = day
    GROUP BY day
)
SELECT *, (sum(net) OVER (ORDER BY day))::BIGINT AS running_net
FROM daily
