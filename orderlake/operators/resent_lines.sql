-- Lines (null equal to null) found in at least two daily files.
SELECT order_id, order_date, product_id, qty, unit_price, user_id, order_status,
       MIN(file_date) AS first_file_date, MAX(file_date) AS last_file_date,
       CAST(COUNT(DISTINCT file_date) AS BIGINT) AS file_count,
       CAST(COUNT(*) AS BIGINT) AS copy_count
FROM daily_orders
GROUP BY ALL
HAVING COUNT(DISTINCT file_date) >= 2
