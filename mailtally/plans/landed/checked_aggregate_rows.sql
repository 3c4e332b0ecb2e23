-- The rows of all aggregate responses, each with the reason, if any, for rejecting it.
WITH items AS (
    SELECT
        * EXCLUDE (body, entries),
        unnest(entries) AS item,
        generate_subscripts(entries, 1)::INTEGER AS row_no
    FROM (SELECT *, {{document}} -> '$.data.attributes.data[*]' AS entries FROM aggregate_responses)
)
SELECT
    *,
    item ->> '$.dimensions[*]' AS dimensions,
    item -> ('$.measurements."' || measurement || '"') AS series,
    TRY_CAST(series AS DOUBLE[]) AS figures,
    CASE
        WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN json_type(item, '$.dimensions') IS DISTINCT FROM 'ARRAY' THEN 'no_dimensions'
        WHEN json_type(series) IS DISTINCT FROM 'ARRAY' THEN 'no_measurement'
        WHEN NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(series, '$[*]'))
            THEN 'bad_number'
    END AS reason
FROM items
