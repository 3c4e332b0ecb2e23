SELECT
    response_id,
    metric_id,
    TRY_CAST(document ->> '$.count' AS BIGINT) AS subscriber_count,
    coalesce(TRY_CAST(document ->> '$.data[0].conversion_count' AS BIGINT), 0) AS conversion_count,
    epoch_ms(TRY_CAST(document ->> '$.data[0].timestamp' AS BIGINT) * 1000)::VARCHAR AS head_time,
    if(subscriber_count = 0, 0, conversion_count / subscriber_count * 100) AS conversion_rate,
    printf('%.2f%%', conversion_rate) AS conversion_text
FROM (SELECT *, {{document}} AS document FROM timeline_pages)
WHERE json_type(document, '$.count') IN ('BIGINT', 'UBIGINT')
    AND json_type(document, '$.data[0].timestamp') IN ('BIGINT', 'UBIGINT')
