SELECT profile_id, consent, consent_timestamp, run_date
FROM {{landed_people}}
QUALIFY row_number() OVER (
    PARTITION BY profile_id ORDER BY run_date DESC, response_id DESC, item_no DESC
) = 1
