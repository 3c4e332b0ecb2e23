SELECT
    source,
    run_date,
    count(*) AS responses,
    count(reason) AS bad_responses,
    coalesce(sum(list_length) FILTER (reason IS NULL), 0)::BIGINT AS items
FROM {{checked_responses}}
GROUP BY ALL
