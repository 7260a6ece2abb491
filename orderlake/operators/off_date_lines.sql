-- uses: accepted_lines
SELECT o.order_id, o.user_id AS customer_id, o.product_id, p.product_name AS name, p.category,
       o.qty AS quantity,
       CAST(CAST(o.qty AS DECIMAL(18, 0)) * o.unit_price AS DECIMAL(38, 2)) AS order_total,
       o.parsed_date AS order_date,
       o.order_status IS NOT DISTINCT FROM 'returned' AS is_returned,
       o.order_status, o.file_date,
       CAST(o.file_day - o.parsed_date AS INTEGER) AS days_late
FROM accepted_lines o
LEFT JOIN products p ON o.product_id = p.product_id
WHERE o.order_status IS DISTINCT FROM 'cancelled'
  AND (o.parsed_date IS NULL OR o.parsed_date <> o.file_day)
