-- uses: daily_revenue
WITH prev AS (
    SELECT order_date, total_daily_revenue,
           LAG(order_date) OVER (ORDER BY order_date) AS previous_date,
           LAG(total_daily_revenue) OVER (ORDER BY order_date) AS previous_revenue
    FROM daily_revenue
)
SELECT order_date, total_daily_revenue, previous_date, previous_revenue,
       CAST(total_daily_revenue - previous_revenue AS DECIMAL(38, 2)) AS change,
       CAST(CAST(round((total_daily_revenue - previous_revenue) * 10000 / NULLIF(previous_revenue, 0))
                 AS DECIMAL(38, 0)) AS DECIMAL(38, 2)) * 0.01 AS change_percent
FROM prev
