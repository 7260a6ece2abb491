-- uses: clean_orders
WITH stats AS (
    SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, category,
           CAST(COUNT(*) AS BIGINT) AS lines,
           CAST(COALESCE(SUM(order_total) FILTER (WHERE NOT is_returned), 0) AS DECIMAL(38, 2)) AS net_revenue,
           CAST(COUNT(DISTINCT order_date) AS BIGINT) AS days
    FROM clean_orders
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT weekday, category, lines, net_revenue, days,
       CAST(CAST(round(net_revenue * 100 / days) AS DECIMAL(38, 0)) AS DECIMAL(38, 2)) * 0.01 AS avg_daily_net_revenue
FROM stats
