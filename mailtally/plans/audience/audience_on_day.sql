SELECT profile_id, valid_from, consent
FROM {{consent_history}}
WHERE valid_from <= DATE '2024-04-29'
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY profile_id)
