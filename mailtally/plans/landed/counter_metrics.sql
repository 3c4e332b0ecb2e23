-- Each event counter, with the name of the metric that it measures.
SELECT *
FROM (
    VALUES
        ('delivered_email_count', 'Received Email'),
        ('bounced_email_count', 'Bounced Email'),
        ('spam_email_count', 'Marked Email as Spam'),
        ('dropped_email_count', 'Dropped Email'),
        ('opened_email_count', 'Opened Email'),
        ('clicked_email_count', 'Clicked Email'),
        ('conversion_active_on_site_count', 'Active on Site'),
        ('conversion_viewed_product_count', 'Viewed Product'),
        ('revenue_unique_count', 'Placed Order'),
        ('total_revenue_count', 'Placed Order'),
        ('total_order_count', 'Placed Order'),
        ('delivered_email_unique_count', 'Received Email'),
        ('revenue_count', 'Placed Order')
) AS needs (counter, name)
