SELECT * EXCLUDE (segment_id, email, city, country)
FROM {{landed_people}}
WHERE segment_id IS NULL
