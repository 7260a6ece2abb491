-- uses: clean_orders
WITH sizes AS (
    SELECT order_id, COUNT(*) AS lines_per_order FROM clean_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
counted AS (
    SELECT lines_per_order, COUNT(*) AS order_count FROM sizes GROUP BY lines_per_order
)
SELECT CAST(lines_per_order AS BIGINT) AS lines_per_order, CAST(order_count AS BIGINT) AS order_count,
       CAST((order_count * 20000 + (SELECT SUM(order_count) FROM counted))
            // (2 * (SELECT SUM(order_count) FROM counted)) AS DECIMAL(38, 2)) * 0.01 AS share_percent
FROM counted
