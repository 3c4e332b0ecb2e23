-- Two report rows for each run_date of the relation "counters".
SELECT
    strftime(run_date, '%m-%d-%Y') AS date,
    unnest(['Active on Site', 'Viewed Product']) AS title,
    open_rate,
    click_rate,
    unsubscribed_rate,
    bounce_rate,
    delivery_rate,
    unnest([conversion_active_on_site_rate, conversion_viewed_product_rate]) AS conversion_rate,
    revenue_per_email,
    product_purchase_rate,
    average_order_value,
    new_subscriber_count AS new_subscribers,
    subscriber_count AS subscriber_counts
FROM {{kpis_of_counters}}
