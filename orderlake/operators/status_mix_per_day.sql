-- uses: accepted_lines
SELECT parsed_date AS order_date,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE lower(trim(order_status)) = 'completed') AS BIGINT) AS completed,
       CAST(COUNT(*) FILTER (WHERE lower(trim(order_status)) = 'returned') AS BIGINT) AS returned,
       CAST(COUNT(*) FILTER (WHERE lower(trim(order_status)) = 'cancelled') AS BIGINT) AS cancelled,
       CAST(COUNT(*) FILTER (WHERE order_status IS NOT NULL
                             AND lower(trim(order_status)) NOT IN ('completed', 'returned', 'cancelled')) AS BIGINT)
           AS other,
       CAST(COUNT(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_status
FROM accepted_lines
WHERE parsed_date IS NOT NULL
GROUP BY parsed_date
