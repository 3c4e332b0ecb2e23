WITH asked AS (
    SELECT response_id, metric_id, measurement
    FROM aggregate_responses
    WHERE run_date = (SELECT max(run_date) FROM aggregate_responses)
        AND by_fields = ['$message']
        AND measurement IN ('count', 'unique')
),
landed AS (
    SELECT metric_id, measurement, coalesce(dimensions[1], '') AS message, month, sum(value) AS told
    FROM {{aggregate_responses_ingest}}
    SEMI JOIN asked USING (response_id)
    GROUP BY ALL
),
recounted AS (
    SELECT *, if(measurement = 'count', event_count, unique_count) AS counted
    FROM {{metric_aggregate_by_message}}
    JOIN (SELECT DISTINCT metric_id, measurement FROM asked) USING (metric_id)
)
SELECT
    metric_id,
    measurement,
    message,
    month,
    coalesce(told, 0) AS landed_value,
    coalesce(counted, 0) AS event_value,
    landed_value = event_value AS agrees
FROM landed
FULL JOIN recounted USING (metric_id, measurement, message, month)
WHERE landed_value <> 0 OR event_value <> 0
