-- Completed revenue per catalogue category over all files.
SELECT p.category,
       CAST(SUM(CAST(o.qty AS DECIMAL(18, 0)) * o.unit_price) AS DECIMAL(38, 2)) AS total_price
FROM daily_orders o
LEFT JOIN products p ON o.product_id = p.product_id
WHERE o.order_status = 'completed'
GROUP BY p.category
ORDER BY p.category NULLS LAST
