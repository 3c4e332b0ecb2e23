WITH items AS (
    SELECT response_id, unnest(entries) AS item, generate_subscripts(entries, 1) AS item_no
    FROM (SELECT *, {{document}} -> '$.data[*]' AS entries FROM timeline_pages)
)
SELECT
    response_id,
    item_no::INTEGER AS entry_no,
    item ->> '$.statistic_id' AS statistic_id,
    epoch_ms(TRY_CAST(item ->> '$.timestamp' AS BIGINT) * 1000)::VARCHAR AS event_time,
    coalesce(TRY_CAST(item ->> '$.conversion_count' AS BIGINT), 0) AS conversion_count
FROM items
WHERE json_type(item) = 'OBJECT'
