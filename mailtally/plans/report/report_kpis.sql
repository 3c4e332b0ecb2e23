WITH counters AS {{report_counters}}
SELECT
    open_rate,
    click_rate,
    unsubscribed_rate,
    bounce_rate,
    delivery_rate,
    conversion_active_on_site_rate,
    conversion_viewed_product_rate,
    revenue_per_email,
    product_purchase_rate,
    average_order_value,
    subscriber_count,
    new_subscriber_count
FROM {{kpis_of_counters}}
