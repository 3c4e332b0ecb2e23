SELECT * EXCLUDE (title, city)
FROM {{landed_people}}
WHERE segment_id IS NOT NULL
