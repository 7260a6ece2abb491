-- Per warehouse code as written: products, rows, stock, low stock and data problems.
SELECT i.warehouse_id,
       CAST(COUNT(DISTINCT i.product_id) AS BIGINT) AS product_count,
       CAST(COUNT(*) AS BIGINT) AS stock_rows,
       CAST(SUM(i.stock_on_hand) AS BIGINT) AS total_stock,
       CAST(COUNT(*) FILTER (WHERE i.stock_on_hand < 50) AS BIGINT) AS low_stock_rows,
       CAST(COUNT(*) FILTER (WHERE i.stock_on_hand IS NULL) AS BIGINT) AS null_stock_rows,
       CAST(COUNT(*) FILTER (WHERE i.product_id IS NULL
                             OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
            AS BIGINT) AS unknown_product_rows
FROM inventory i
GROUP BY i.warehouse_id
