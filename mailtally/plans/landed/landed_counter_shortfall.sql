WITH needs AS {{counter_metrics}},
spine AS (
    SELECT run_date, unnest((SELECT list(counter) FROM needs)) AS counter
    FROM (SELECT DISTINCT run_date FROM metric_pages)
),
totals AS MATERIALIZED (
    SELECT run_date, metric_id, request, dimensions, coalesce(sum(list_sum(figures)), 0) AS value
    FROM {{checked_aggregate_rows}}
    WHERE reason IS NULL AND CASE
        WHEN request IN ('delivered_email_count', 'opened_email_count') THEN dimensions = ['msg_0']
        WHEN request LIKE 'conversion%' THEN dimensions IS DISTINCT FROM ['']
        ELSE true
    END
    GROUP BY ALL
),
damaged AS MATERIALIZED (
    SELECT run_date, metric_id, request, count(*) AS responses
    FROM aggregate_responses
    WHERE response_id IN (
        SELECT response_id
        FROM {{landed_lost_responses}}
        WHERE lost AND source = 'aggregate_responses'
    )
    GROUP BY ALL
),
missing AS (
    SELECT damaged.run_date, metric_id, request, arg_max(value, totals.run_date) AS stand_in
    FROM damaged
    JOIN totals USING (metric_id, request)
    WHERE totals.run_date BETWEEN damaged.run_date - 7 AND damaged.run_date
    GROUP BY damaged.run_date, metric_id, request, dimensions
    HAVING max(totals.run_date) < damaged.run_date
),
counted AS (
    SELECT run_date, counter, value, responses, stand_in
    FROM (FROM totals UNION ALL BY NAME FROM damaged UNION ALL BY NAME FROM missing)
    JOIN {{metric_pages_ingest}} AS metrics USING (run_date, metric_id)
    JOIN needs ON counter = request AND needs.name = metrics.name
)
SELECT
    run_date,
    counter,
    coalesce(sum(value), 0) AS landed_total,
    coalesce(sum(responses), 0)::BIGINT AS lost_responses,
    count(stand_in) AS missing_groups,
    coalesce(sum(stand_in), 0) AS shortfall,
    landed_total + shortfall AS mended_total
FROM spine
LEFT JOIN counted USING (run_date, counter)
GROUP BY run_date, counter
