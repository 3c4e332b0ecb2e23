-- DuckDB prints a double without an exponent from 0.0001 up to 10^16.
SELECT
    date,
    title,
    open_rate || '%' AS open_rate,
    click_rate || '%' AS click_rate,
    unsubscribed_rate || '%' AS unsubscribed_rate,
    bounce_rate || '%' AS bounce_rate,
    delivery_rate || '%' AS delivery_rate,
    conversion_rate || '%' AS conversion_rate,
    revenue_per_email::VARCHAR AS revenue_per_email,
    product_purchase_rate || '%' AS product_purchase_rate,
    average_order_value::VARCHAR AS average_order_value,
    new_subscribers::VARCHAR AS new_subscribers,
    subscriber_counts::VARCHAR AS subscriber_counts
FROM {{daily_report}}
