-- uses: clean_orders
WITH stock AS (
    SELECT product_id, SUM(stock_on_hand) AS total_stock FROM inventory
    WHERE product_id IS NOT NULL GROUP BY product_id
),
sold AS (
    SELECT product_id, SUM(quantity) AS units FROM clean_orders
    WHERE product_id IS NOT NULL
      AND order_date BETWEEN (SELECT MAX(order_date) FROM clean_orders) - 27 AND (SELECT MAX(order_date) FROM clean_orders)
    GROUP BY product_id
)
SELECT s.product_id, CAST(s.total_stock AS BIGINT) AS total_stock,
       CAST(COALESCE(u.units, 0) AS BIGINT) AS units_28d,
       COALESCE(u.units, 0) / 28.0 AS avg_daily_units,
       CASE WHEN COALESCE(u.units, 0) <> 0 AND s.total_stock IS NOT NULL
            THEN s.total_stock / (COALESCE(u.units, 0) / 28.0) END AS cover_days
FROM stock s LEFT JOIN sold u USING (product_id)
