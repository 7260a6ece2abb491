-- uses: clean_orders
WITH items AS (
    SELECT DISTINCT order_id, product_id FROM clean_orders WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
total AS (
    SELECT CAST(COUNT(DISTINCT order_id) AS DOUBLE) AS baskets FROM items
),
per_product AS (
    SELECT product_id, COUNT(*) AS orders FROM items GROUP BY product_id
),
pairs AS (
    SELECT a.product_id AS antecedent, b.product_id AS consequent, COUNT(*) AS pair_orders
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
)
SELECT p.antecedent, p.consequent, CAST(p.pair_orders AS BIGINT) AS pair_orders,
       p.pair_orders / t.baskets AS support,
       CAST(p.pair_orders AS DOUBLE) / pa.orders AS confidence,
       (CAST(p.pair_orders AS DOUBLE) / pa.orders) / (pc.orders / t.baskets) AS lift
FROM pairs p
CROSS JOIN total t
JOIN per_product pa ON pa.product_id = p.antecedent
JOIN per_product pc ON pc.product_id = p.consequent
WHERE p.pair_orders / t.baskets >= 0.0005
  AND CAST(p.pair_orders AS DOUBLE) / pa.orders >= 0.01
