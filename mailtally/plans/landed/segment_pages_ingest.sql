WITH parsed AS (SELECT * EXCLUDE (body), {{document}} AS document FROM segment_pages),
items AS (
    SELECT *, unnest(entries) AS item, generate_subscripts(entries, 1) AS item_no
    FROM (SELECT *, document -> '$.data[*]' AS entries FROM parsed WHERE segment_id IS NULL)
),
listed AS (
    SELECT run_date, item ->> '$.id' AS id, item ->> '$.attributes.name' AS name
    FROM items
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY response_id, item_no) = 1
),
details AS (
    SELECT *
    FROM parsed
    WHERE json_type(document, '$.data.attributes') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY run_date, segment_id ORDER BY response_id DESC) = 1
)
SELECT
    listed.run_date,
    id AS segment_id,
    name,
    response_id IS NOT NULL AS has_detail,
    TRY_CAST(document ->> '$.data.attributes.profile_count' AS BIGINT) AS profile_count
FROM listed
LEFT JOIN details ON details.run_date = listed.run_date AND details.segment_id = id
