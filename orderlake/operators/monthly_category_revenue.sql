-- uses: clean_orders
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COUNT(*) FILTER (WHERE is_returned) AS BIGINT) AS returned_lines,
       CAST(COALESCE(SUM(order_total) FILTER (WHERE NOT is_returned), 0) AS DECIMAL(38, 2)) AS net_revenue
FROM clean_orders
WHERE order_date IS NOT NULL
GROUP BY 1, 2
