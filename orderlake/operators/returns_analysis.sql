-- uses: clean_orders
WITH stats AS (
    SELECT o.product_id, p.product_name,
           COUNT(o.order_id) AS total_orders,
           COUNT(*) FILTER (WHERE o.is_returned) AS total_returns
    FROM clean_orders o
    JOIN products p ON o.product_id = p.product_id
    GROUP BY o.product_id, p.product_name
)
SELECT product_id, product_name,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_returns AS BIGINT) AS total_returns,
       CAST((total_returns * 20000 + total_orders) // (2 * NULLIF(total_orders, 0)) AS DECIMAL(38, 2)) * 0.01
           AS return_rate_percent
FROM stats
