-- The relation "counters" with its KPIs.
SELECT
    *,
    delivered_email_count AS delivered,
    delivered + bounced_email_count + spam_email_count + dropped_email_count AS total_recipients,
    if(delivered = 0, 0, opened_email_count / delivered * 100) AS open_rate,
    if(delivered = 0, 0, clicked_email_count / delivered * 100) AS click_rate,
    if(total_recipients = 0, 0, unsubscribed_count / total_recipients * 100) AS unsubscribed_rate,
    if(total_recipients = 0, 0, bounced_email_count / total_recipients * 100) AS bounce_rate,
    if(total_recipients = 0, 0, delivered / total_recipients * 100) AS delivery_rate,
    if(delivered = 0, 0, conversion_active_on_site_count / delivered * 100)
        AS conversion_active_on_site_rate,
    if(delivered = 0, 0, conversion_viewed_product_count / delivered * 100)
        AS conversion_viewed_product_rate,
    if(delivered = 0, 0, revenue_count::DOUBLE / delivered) AS revenue_per_email,
    if(
        delivered_email_unique_count = 0,
        0,
        revenue_unique_count / delivered_email_unique_count * 100
    ) AS product_purchase_rate,
    if(total_order_count = 0, 0, total_revenue_count::DOUBLE / total_order_count)
        AS average_order_value
FROM counters
