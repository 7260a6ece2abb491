-- uses: clean_orders
WITH by_category AS (
    SELECT order_date, category,
           CAST(SUM(CASE WHEN NOT is_returned THEN order_total ELSE 0 END) AS DECIMAL(38, 2)) AS daily_revenue
    FROM clean_orders
    WHERE order_date IS NOT NULL
    GROUP BY order_date, category
)
SELECT order_date, category, daily_revenue,
       CAST(RANK() OVER (PARTITION BY order_date ORDER BY daily_revenue DESC NULLS FIRST) AS INTEGER) AS category_rank
FROM by_category
