-- uses: clean_orders
WITH lines AS (
    SELECT * FROM clean_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (
    SELECT customer_id, MIN(order_date) AS first_order_date FROM lines GROUP BY customer_id
)
SELECT f.customer_id, f.first_order_date,
       CAST(date_trunc('month', f.first_order_date) AS DATE) AS cohort_month,
       CAST(COUNT(*) AS BIGINT) AS first_day_lines
FROM firsts f
JOIN lines l ON l.customer_id = f.customer_id AND l.order_date = f.first_order_date
GROUP BY f.customer_id, f.first_order_date
