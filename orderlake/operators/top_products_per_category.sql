-- uses: clean_orders
WITH stats AS (
    SELECT category, product_id,
           CAST(COALESCE(SUM(order_total) FILTER (WHERE NOT is_returned), 0) AS DECIMAL(38, 2)) AS net_revenue,
           CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
    FROM clean_orders
    WHERE product_id IS NOT NULL
    GROUP BY category, product_id
),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY net_revenue DESC, product_id) AS INTEGER)
               AS rank_in_category
    FROM stats
)
SELECT * FROM ranked WHERE rank_in_category <= 5
