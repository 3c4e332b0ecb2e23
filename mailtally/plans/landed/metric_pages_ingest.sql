WITH items AS (
    SELECT *, unnest(entries) AS item, generate_subscripts(entries, 1) AS item_no
    FROM (SELECT run_date, response_id, {{document}} -> '$.data[*]' AS entries FROM metric_pages)
),
numbered AS (
    SELECT
        run_date,
        item ->> '$.id' AS metric_id,
        item ->> '$.attributes.name' AS name,
        row_number() OVER (PARTITION BY run_date ORDER BY response_id, item_no) AS position
    FROM items
    WHERE metric_id IS NOT NULL
)
SELECT *
FROM numbered
QUALIFY position = min(position) OVER (PARTITION BY run_date, metric_id)
