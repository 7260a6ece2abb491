-- uses: daily_revenue
SELECT d.order_date, d.total_daily_revenue,
       CAST(SUM(w.total_daily_revenue) AS DECIMAL(38, 2)) AS revenue_7d,
       CAST(COUNT(*) AS INTEGER) AS days_with_data
FROM daily_revenue d
JOIN daily_revenue w ON w.order_date BETWEEN d.order_date - 6 AND d.order_date
GROUP BY d.order_date, d.total_daily_revenue
