-- uses: clean_orders
WITH held AS (
    SELECT product_id, upper(trim(warehouse_id, ' ')) AS code, SUM(stock_on_hand) AS stock
    FROM inventory
    WHERE product_id IS NOT NULL AND stock_on_hand IS NOT NULL AND trim(warehouse_id, ' ') <> ''
    GROUP BY ALL
),
sold AS (
    SELECT product_id, SUM(quantity) AS units FROM clean_orders
    WHERE order_date > (SELECT MAX(order_date) FROM clean_orders) - 28 GROUP BY product_id
)
SELECT g.product_id, g.code AS from_warehouse, s.code AS to_warehouse, CAST(g.stock AS BIGINT) AS from_stock,
       CAST(s.stock AS BIGINT) AS to_stock, CAST(COALESCE(units, 0) AS BIGINT) AS units_28d,
       CAST(LEAST(50 - s.stock, g.stock - GREATEST(50, COALESCE(units, 0))) AS BIGINT) AS transfer_units
FROM held g JOIN held s ON s.product_id = g.product_id AND s.stock < 50
LEFT JOIN sold ON sold.product_id = g.product_id
WHERE g.stock > 50 AND g.stock > COALESCE(units, 0)
