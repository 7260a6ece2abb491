-- uses: clean_orders
WITH days AS (
    SELECT DISTINCT customer_id, order_date FROM clean_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (
    SELECT customer_id, MIN(order_date) AS first_day FROM days GROUP BY customer_id
)
SELECT d.order_date,
       CAST(COUNT(*) AS BIGINT) AS active_customers,
       CAST(COUNT(*) FILTER (WHERE d.order_date = f.first_day) AS BIGINT) AS new_customers,
       CAST(COUNT(*) FILTER (WHERE d.order_date <> f.first_day) AS BIGINT) AS returning_customers
FROM days d JOIN firsts f USING (customer_id)
GROUP BY d.order_date
