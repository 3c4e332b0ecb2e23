SELECT response_id, row_no, run_date, request, reason
FROM {{checked_aggregate_rows}}
WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, 0, run_date, request, 'not_a_list'
FROM aggregate_responses
WHERE json_type({{document}}, '$.data.attributes.data') IS DISTINCT FROM 'ARRAY'
