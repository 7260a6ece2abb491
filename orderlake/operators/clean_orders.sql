-- Clean lines of accepted daily files, one row per line and matching catalogue listing.
WITH parsed AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(order_date, '\d{8}') THEN try_strptime(order_date, '%Y%m%d')::DATE
               WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                   THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE
           END AS parsed_date
    FROM daily_orders
),
rejected AS (
    SELECT DISTINCT file_date FROM parsed WHERE order_date IS NOT NULL AND parsed_date IS NULL
)
SELECT o.order_id,
       o.user_id AS customer_id,
       o.product_id,
       p.product_name AS name,
       p.category,
       o.qty AS quantity,
       CAST(CAST(o.qty AS DECIMAL(18, 0)) * o.unit_price AS DECIMAL(38, 2)) AS order_total,
       o.parsed_date AS order_date,
       o.order_status IS NOT DISTINCT FROM 'returned' AS is_returned,
       o.order_status
FROM parsed o
LEFT JOIN products p ON o.product_id = p.product_id
WHERE o.file_date NOT IN (SELECT file_date FROM rejected)
  AND o.order_status IS DISTINCT FROM 'cancelled'
