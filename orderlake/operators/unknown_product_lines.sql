-- uses: clean_orders
SELECT product_id,
       CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(quantity) AS BIGINT) AS units,
       MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date
FROM clean_orders
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
