-- uses: clean_orders
SELECT product_id, order_date,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE is_returned), 0) AS BIGINT) AS returned_units,
       CAST(COALESCE(SUM(order_total) FILTER (WHERE NOT is_returned), 0) AS DECIMAL(38, 2)) AS net_revenue,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM clean_orders
WHERE product_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY product_id, order_date
