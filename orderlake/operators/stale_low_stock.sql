-- Low stock (< 50) whose restock is unknown or more than 60 days before 2025-12-31.
SELECT i.product_id, i.warehouse_id, i.stock_on_hand, i.last_restock_date,
       CAST(DATE '2025-12-31' - i.last_restock_date AS INTEGER) AS days_since_restock,
       p.product_name, p.category
FROM inventory i
LEFT JOIN products p ON p.product_id = i.product_id
WHERE i.stock_on_hand < 50
  AND (i.last_restock_date IS NULL OR DATE '2025-12-31' - i.last_restock_date > 60)
