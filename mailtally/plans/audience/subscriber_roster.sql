SELECT *
FROM {{member_standing}}
WHERE segment_id IN (SELECT segment_id FROM segment_catalog WHERE name = 'All Subscribers Segment')
