-- Each metric id with the name of its first listing.
SELECT metric_id, name
FROM metric_catalog
QUALIFY row_number() OVER (PARTITION BY metric_id ORDER BY position) = 1
