-- One row per distinct line (null equal to null), keeping the earliest landing, then earliest file.
SELECT order_id, order_date, product_id, qty, unit_price, user_id, order_status, file_date,
       timezone('UTC', landed_at) AS landed_at
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY order_id, order_date, product_id, qty, unit_price, user_id, order_status
        ORDER BY landed_at, file_date) AS copy_number
    FROM daily_orders
)
WHERE copy_number = 1
