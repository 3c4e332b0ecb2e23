-- The event counters of each part of the relation "parted": events with a column "part".
WITH marked AS (
    SELECT
        *,
        CASE WHEN profile_id IS NOT NULL THEN (metric_id, month, profile_id) END AS person,
        attributed_message <> '' AS attributed
    FROM parted
)
SELECT
    part,
    count(*) FILTER (name = 'Received Email' AND in_focus) AS delivered_email_count,
    count(DISTINCT (person, bounce_type))
        FILTER (name = 'Bounced Email' AND person IS NOT NULL) AS bounced_email_count,
    count(*) FILTER (name = 'Marked Email as Spam') AS spam_email_count,
    count(*) FILTER (name = 'Dropped Email') AS dropped_email_count,
    count(DISTINCT (person, message))
        FILTER (name = 'Opened Email' AND in_focus AND person IS NOT NULL) AS opened_email_count,
    count(DISTINCT (person, message))
        FILTER (name = 'Clicked Email' AND person IS NOT NULL) AS clicked_email_count,
    count(DISTINCT (person, attributed_message))
        FILTER (name = 'Active on Site' AND attributed AND person IS NOT NULL)
        AS conversion_active_on_site_count,
    count(DISTINCT (person, attributed_message))
        FILTER (name = 'Viewed Product' AND attributed AND person IS NOT NULL)
        AS conversion_viewed_product_count,
    count(DISTINCT (person, attributed_message, attributed_flow))
        FILTER (name = 'Placed Order' AND attributed AND person IS NOT NULL)
        AS revenue_unique_count,
    coalesce(sum(value) FILTER (name = 'Placed Order'), 0)::DECIMAL(28, 2) AS total_revenue_count,
    count(*) FILTER (name = 'Placed Order') AS total_order_count,
    count(DISTINCT (person, message))
        FILTER (name = 'Received Email' AND person IS NOT NULL) AS delivered_email_unique_count,
    coalesce(sum(value) FILTER (name = 'Placed Order' AND attributed), 0)::DECIMAL(28, 2)
        AS revenue_count
FROM marked
GROUP BY part
