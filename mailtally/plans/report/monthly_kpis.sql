WITH parted AS (
    SELECT *, month AS part, true AS in_focus
    FROM {{period_months}}
    LEFT JOIN {{period_events}} USING (month)
),
counters AS (SELECT *, NULL::BIGINT AS unsubscribed_count FROM {{counters_by_part}})
SELECT
    part AS month,
    total_recipients,
    open_rate,
    click_rate,
    bounce_rate,
    delivery_rate,
    conversion_active_on_site_rate,
    conversion_viewed_product_rate,
    revenue_per_email,
    product_purchase_rate,
    average_order_value
FROM {{kpis_of_counters}}
