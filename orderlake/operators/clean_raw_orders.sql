-- The flat feed with parsed dates, returns flagged ignoring case, and line totals.
SELECT order_id,
       CASE
           WHEN regexp_full_match(order_date, '\d{8}') THEN strptime(order_date, '%Y%m%d')::DATE
           WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
               THEN strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE
           WHEN order_date IS NOT NULL THEN error('malformed order_date: ' || order_date)
       END AS order_date,
       category,
       quantity,
       unit_price,
       status,
       lower(status) IS NOT DISTINCT FROM 'returned' AS is_returned,
       CAST(CAST(quantity AS DECIMAL(18, 0)) * unit_price AS DECIMAL(38, 2)) AS order_total
FROM raw_orders
