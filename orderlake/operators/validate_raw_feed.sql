-- One profiling row for the flat order feed.
SELECT CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_order_date,
       CAST(COUNT(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_category,
       CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_quantity,
       CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_unit_price,
       CAST(COUNT(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_status,
       CAST(COUNT(*) FILTER (WHERE order_date IS NOT NULL AND (CASE
               WHEN regexp_full_match(order_date, '\d{8}') THEN try_strptime(order_date, '%Y%m%d')::DATE
               WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                   THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE
           END) IS NULL) AS BIGINT) AS malformed_date,
       CAST(COUNT(*) FILTER (WHERE status IS NOT NULL
                             AND lower(status) NOT IN ('completed', 'returned', 'cancelled')) AS BIGINT)
           AS unknown_status,
       CAST(COUNT(*) FILTER (WHERE quantity = 0) AS BIGINT) AS zero_quantity,
       CAST((SELECT COUNT(*) FROM (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL
                                   GROUP BY order_id HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_order_ids
FROM raw_orders
