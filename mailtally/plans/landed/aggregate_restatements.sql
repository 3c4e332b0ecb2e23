WITH cells AS (
    SELECT
        run_date,
        metric_id,
        request,
        coalesce(dimensions[1], '') AS dimension_1,
        coalesce(dimensions[2], '') AS dimension_2,
        month,
        sum(value) AS figure
    FROM {{aggregate_responses_ingest}}
    GROUP BY ALL
)
SELECT
    * EXCLUDE (figure),
    lag(run_date) OVER by_run AS previous_run,
    lag(figure) OVER by_run AS old_value,
    figure AS new_value
FROM cells
WINDOW by_run AS (
    PARTITION BY metric_id, request, dimension_1, dimension_2, month ORDER BY run_date
)
QUALIFY abs(new_value::DECIMAL(38, 9) - old_value::DECIMAL(38, 9)) >= 0.005
