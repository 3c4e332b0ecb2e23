SELECT DISTINCT
    date,
    title,
    open_rate,
    click_rate,
    unsubscribed_rate,
    bounce_rate,
    delivery_rate,
    conversion_rate,
    revenue_per_email,
    product_purchase_rate,
    average_order_value,
    new_subscribers,
    subscriber_counts
FROM report_history
