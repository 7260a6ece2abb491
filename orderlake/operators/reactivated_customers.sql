-- uses: clean_orders
WITH days AS (
    SELECT DISTINCT customer_id, order_date FROM clean_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
gaps AS (
    SELECT customer_id, order_date,
           LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS previous_order_date
    FROM days
)
SELECT customer_id, order_date AS reactivation_date, previous_order_date,
       CAST(order_date - previous_order_date AS INTEGER) AS gap_days
FROM gaps
WHERE order_date - previous_order_date > 90
