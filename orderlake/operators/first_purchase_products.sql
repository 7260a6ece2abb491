-- uses: clean_orders
WITH lines AS (
    SELECT * FROM clean_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (
    SELECT customer_id, MIN(order_date) AS first_day FROM lines GROUP BY customer_id
)
SELECT l.product_id,
       CAST(COUNT(DISTINCT l.customer_id) AS BIGINT) AS first_buyers,
       CAST(COUNT(*) AS BIGINT) AS first_lines
FROM lines l JOIN firsts f ON l.customer_id = f.customer_id AND l.order_date = f.first_day
WHERE l.product_id IS NOT NULL
GROUP BY l.product_id
