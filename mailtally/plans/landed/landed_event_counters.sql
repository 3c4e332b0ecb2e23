WITH needs AS {{counter_metrics}},
spine AS (
    SELECT run_date, unnest((SELECT list(counter) FROM needs)) AS counter
    FROM (SELECT DISTINCT run_date FROM metric_pages)
),
counted AS (
    SELECT run_date, counter, value
    FROM {{aggregate_responses_ingest}}
    JOIN {{metric_pages_ingest}} AS metrics USING (run_date, metric_id)
    JOIN needs ON counter = request AND needs.name = metrics.name
    WHERE CASE
        WHEN counter IN ('delivered_email_count', 'opened_email_count') THEN dimensions = ['msg_0']
        WHEN counter LIKE 'conversion%' THEN dimensions IS DISTINCT FROM ['']
        ELSE true
    END
)
SELECT run_date, counter, coalesce(sum(value), 0) AS total
FROM spine
LEFT JOIN counted USING (run_date, counter)
GROUP BY ALL
