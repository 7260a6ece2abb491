-- Stock rows whose product id is null or not in the catalogue.
SELECT i.product_id, i.warehouse_id, i.stock_on_hand, i.last_restock_date
FROM inventory i
WHERE i.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
