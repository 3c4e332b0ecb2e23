WITH sightings AS (
    SELECT *
    FROM {{profile_pages_ingest}}
    QUALIFY row_number() OVER (
        PARTITION BY profile_id, run_date ORDER BY response_id DESC, item_no DESC
    ) = 1
),
starts AS (
    SELECT *
    FROM sightings
    WINDOW by_run AS (PARTITION BY profile_id ORDER BY run_date)
    QUALIFY row_number() OVER by_run = 1 OR consent IS DISTINCT FROM lag(consent) OVER by_run
)
SELECT
    profile_id,
    run_date AS valid_from,
    lead(run_date) OVER (PARTITION BY profile_id ORDER BY run_date) AS valid_to,
    consent
FROM starts
