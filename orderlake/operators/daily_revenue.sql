-- uses: clean_orders
WITH by_category AS (
    SELECT order_date, category,
           SUM(CASE WHEN NOT is_returned THEN order_total ELSE 0 END) AS revenue
    FROM clean_orders
    WHERE order_date IS NOT NULL
    GROUP BY order_date, category
),
ranked AS (
    SELECT *, RANK() OVER (PARTITION BY order_date ORDER BY revenue DESC NULLS FIRST) AS category_rank
    FROM by_category
)
SELECT order_date,
       CAST(SUM(revenue) AS DECIMAL(38, 2)) AS total_daily_revenue,
       MIN(category) FILTER (WHERE category_rank = 1) AS top_category
FROM ranked
GROUP BY order_date
