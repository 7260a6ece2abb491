-- uses: clean_orders
WITH lines AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS activity_month, order_total, is_returned
    FROM clean_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (
    SELECT customer_id, MIN(activity_month) AS cohort_month FROM lines GROUP BY customer_id
),
grouped AS (
    SELECT c.cohort_month,
           CAST((year(l.activity_month) - year(c.cohort_month)) * 12
                + month(l.activity_month) - month(c.cohort_month) AS INTEGER) AS month_number,
           CAST(COUNT(DISTINCT l.customer_id) AS BIGINT) AS active_customers,
           CAST(COALESCE(SUM(l.order_total) FILTER (WHERE NOT l.is_returned), 0) AS DECIMAL(38, 2)) AS net_revenue
    FROM lines l JOIN cohorts c USING (customer_id)
    GROUP BY 1, 2
)
SELECT cohort_month, month_number, active_customers, net_revenue,
       CAST(CAST(round(net_revenue * 100 / active_customers) AS DECIMAL(38, 0)) AS DECIMAL(38, 2)) * 0.01
           AS revenue_per_customer
FROM grouped
