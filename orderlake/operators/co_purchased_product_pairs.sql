-- uses: clean_orders
WITH items AS (
    SELECT DISTINCT order_id, product_id FROM clean_orders WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
per_product AS (
    SELECT product_id, COUNT(*) AS orders FROM items GROUP BY product_id
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
    HAVING COUNT(*) >= 2
)
SELECT p.product_a, p.product_b, CAST(p.orders_together AS BIGINT) AS orders_together,
       CAST(pa.orders AS BIGINT) AS orders_a, CAST(pb.orders AS BIGINT) AS orders_b
FROM pairs p
JOIN per_product pa ON pa.product_id = p.product_a
JOIN per_product pb ON pb.product_id = p.product_b
