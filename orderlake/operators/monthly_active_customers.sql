-- uses: clean_orders
WITH months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS activity_month
    FROM clean_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (
    SELECT customer_id, MIN(activity_month) AS first_month FROM months GROUP BY customer_id
)
SELECT m.activity_month,
       CAST(COUNT(*) AS BIGINT) AS active_customers,
       CAST(COUNT(*) FILTER (WHERE m.activity_month = f.first_month) AS BIGINT) AS new_customers,
       CAST(COUNT(*) FILTER (WHERE m.activity_month <> f.first_month) AS BIGINT) AS returning_customers
FROM months m JOIN firsts f USING (customer_id)
GROUP BY m.activity_month
