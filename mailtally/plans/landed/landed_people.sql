-- The items with an id on all good profile and member pages.
WITH items AS (
    SELECT
        response_id,
        run_date,
        segment_id,
        unnest(entries) AS item,
        generate_subscripts(entries, 1)::INTEGER AS item_no
    FROM (SELECT *, {{document}} -> '$.data[*]' AS entries FROM profile_pages)
)
SELECT
    response_id,
    item_no,
    run_date,
    segment_id,
    item ->> '$.id' AS profile_id,
    item ->> '$.attributes.title' AS title,
    item ->> '$.attributes.email' AS email,
    item ->> '$.attributes.location.city' AS city,
    item ->> '$.attributes.location.country' AS country,
    item ->> '$.attributes.subscriptions.email.marketing.consent' AS consent,
    item ->> '$.attributes.subscriptions.email.marketing.consent_timestamp' AS consent_timestamp
FROM items
WHERE profile_id IS NOT NULL
