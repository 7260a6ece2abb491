-- uses: clean_raw_orders
SELECT lower(trim(category)) AS category,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(order_total) FILTER (WHERE lower(trim(status)) = 'completed'), 0) AS DECIMAL(38, 2))
           AS completed_revenue,
       CAST(COUNT(*) FILTER (WHERE lower(trim(status)) = 'returned') AS BIGINT) AS returned_lines,
       CAST(COUNT(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS BIGINT) AS cancelled_lines
FROM clean_raw_orders
GROUP BY 1
