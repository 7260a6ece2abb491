-- Completed lines of all files widened with catalogue and stock columns.
SELECT o.order_id, o.order_date, o.product_id, o.qty, o.unit_price, o.user_id, o.order_status,
       p.product_name, p.category, p.price, i.warehouse_id, i.stock_on_hand,
       CAST(CAST(o.qty AS DECIMAL(18, 0)) * o.unit_price AS DECIMAL(38, 2)) AS total_price
FROM daily_orders o
LEFT JOIN products p ON o.product_id = p.product_id
LEFT JOIN inventory i ON o.product_id = i.product_id
WHERE o.order_status = 'completed'
