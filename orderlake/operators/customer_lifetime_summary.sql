-- uses: clean_orders
SELECT customer_id,
       MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(order_total) FILTER (WHERE NOT is_returned), 0) AS DECIMAL(38, 2)) AS net_revenue,
       CAST(COUNT(*) FILTER (WHERE is_returned) AS BIGINT) AS returned_lines,
       CAST(COUNT(DISTINCT date_trunc('month', order_date)) AS BIGINT) AS active_months
FROM clean_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
