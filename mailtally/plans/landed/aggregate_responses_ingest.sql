SELECT
    response_id,
    row_no,
    (DATE '2023-12-01' + to_months((generate_subscripts(figures, 1) - 1)::INTEGER))::DATE AS month,
    run_date,
    metric_id,
    request,
    measurement,
    dimensions,
    unnest(figures) AS value
FROM {{checked_aggregate_rows}}
WHERE reason IS NULL
