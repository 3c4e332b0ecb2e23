SELECT response_id, item_no, run_date, segment_id, profile_id, city, consent
FROM {{landed_people}}
