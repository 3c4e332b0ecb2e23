WITH counters AS (
    SELECT *
    FROM (
        PIVOT {{landed_event_counters}}
        ON counter IN (
            'delivered_email_count',
            'bounced_email_count',
            'spam_email_count',
            'dropped_email_count',
            'opened_email_count',
            'clicked_email_count',
            'conversion_active_on_site_count',
            'conversion_viewed_product_count',
            'revenue_unique_count',
            'total_revenue_count',
            'total_order_count',
            'delivered_email_unique_count',
            'revenue_count'
        )
        USING sum(total)
    )
    JOIN {{landed_audience_counters}} USING (run_date)
),
batch AS {{report_of_counters}}
SELECT *
FROM {{history_with_batch}}
