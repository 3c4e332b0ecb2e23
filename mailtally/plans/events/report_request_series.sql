WITH requests (request, name, measurement, grouped_by) AS (
    VALUES
        ('delivered_email_count', 'Received Email', 'count', 'message'),
        ('bounced_email_count', 'Bounced Email', 'unique', 'bounce type'),
        ('spam_email_count', 'Marked Email as Spam', 'count', 'message'),
        ('dropped_email_count', 'Dropped Email', 'count', 'message'),
        ('opened_email_count', 'Opened Email', 'unique', 'message'),
        ('clicked_email_count', 'Clicked Email', 'unique', 'message'),
        ('conversion_active_on_site_count', 'Active on Site', 'unique', 'credit'),
        ('conversion_viewed_product_count', 'Viewed Product', 'unique', 'credit'),
        ('revenue_unique_count', 'Placed Order', 'unique', 'credit and flow'),
        ('total_revenue_count', 'Placed Order', 'sum_value', 'flow'),
        ('total_order_count', 'Placed Order', 'count', 'flow'),
        ('delivered_email_unique_count', 'Received Email', 'unique', 'message'),
        ('revenue_count', 'Placed Order', 'sum_value', 'credit and flow')
),
monthly AS (
    SELECT
        request,
        metric_id,
        CASE grouped_by
            WHEN 'message' THEN message
            WHEN 'bounce type' THEN bounce_type
            WHEN 'flow' THEN flow
            ELSE attributed_message
        END AS dimension_1,
        if(grouped_by = 'credit and flow', attributed_flow, '') AS dimension_2,
        measurement,
        month,
        CASE any_value(measurement)
            WHEN 'count' THEN count(*)
            WHEN 'unique' THEN count(DISTINCT profile_id)
            ELSE sum(value)
        END::DECIMAL(28, 2) AS figure
    FROM {{period_events}}
    JOIN requests USING (name)
    WHERE grouped_by <> 'credit and flow' OR attributed_message <> ''
    GROUP BY ALL
),
spine AS (
    SELECT *, unnest((SELECT list(month) FROM {{period_months}})) AS month
    FROM (SELECT DISTINCT * EXCLUDE (month, figure) FROM monthly)
)
SELECT
    spine.* EXCLUDE (month),
    list(coalesce(figure, 0) ORDER BY month) AS series,
    coalesce(sum(figure), 0)::DECIMAL(28, 2) AS total
FROM spine
LEFT JOIN monthly USING (request, metric_id, dimension_1, dimension_2, measurement, month)
GROUP BY ALL
