WITH weeks AS (
    SELECT
        count(*) FILTER (name = 'Received Email') AS emails_per_week,
        count(*) FILTER (name = 'Opened Email') AS week_opens,
        bool_or(name IN ('Unsubscribed from List', 'Marked Email as Spam')) AS opted_out
    FROM {{period_events}}
    WHERE profile_id IS NOT NULL
    GROUP BY profile_id, date_trunc('week', event_time)
)
SELECT
    emails_per_week,
    count(*) AS person_weeks,
    sum(week_opens)::BIGINT AS opens,
    count(*) FILTER (opted_out) AS opt_outs,
    opens / sum(emails_per_week) AS opens_per_email,
    opt_outs / person_weeks * 100 AS opt_out_rate
FROM weeks
WHERE emails_per_week > 0
GROUP BY emails_per_week
