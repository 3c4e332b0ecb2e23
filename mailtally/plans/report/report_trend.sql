WITH settled AS (
    SELECT *, {{keyed_day}} AS day
    FROM {{report_dedup}}
    WHERE day IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY date, title) = 1
)
SELECT
    title,
    day,
    (day - lag(day) OVER by_day)::INTEGER AS days_since_previous,
    open_rate - lag(open_rate) OVER by_day AS open_rate_change,
    subscriber_counts - lag(subscriber_counts) OVER by_day AS subscriber_change,
    (
        SELECT avg(near.conversion_rate)
        FROM settled AS near
        WHERE near.title = own.title AND near.day BETWEEN own.day - 6 AND own.day
    ) AS conversion_rate_7d
FROM settled AS own
WINDOW by_day AS (PARTITION BY title ORDER BY day)
