-- uses: clean_orders
SELECT order_id,
       MIN(customer_id) AS customer_id,
       MIN(order_date) AS order_date,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(order_total), 0) AS DECIMAL(38, 2)) AS gross_total,
       CAST(COALESCE(SUM(order_total) FILTER (WHERE NOT is_returned), 0) AS DECIMAL(38, 2)) AS net_total,
       CAST(COUNT(*) FILTER (WHERE is_returned) AS BIGINT) AS returned_lines
FROM clean_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
