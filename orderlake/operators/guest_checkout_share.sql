-- uses: clean_orders
WITH stats AS (
    SELECT order_date,
           COUNT(*) AS lines,
           COUNT(*) FILTER (WHERE customer_id IS NULL) AS guest_lines,
           COALESCE(SUM(order_total) FILTER (WHERE customer_id IS NULL AND NOT is_returned), 0) AS guest_net
    FROM clean_orders
    WHERE order_date IS NOT NULL
    GROUP BY order_date
)
SELECT order_date, CAST(lines AS BIGINT) AS lines, CAST(guest_lines AS BIGINT) AS guest_lines,
       CAST((guest_lines * 20000 + lines) // (2 * lines) AS DECIMAL(38, 2)) * 0.01 AS guest_share_percent,
       CAST(guest_net AS DECIMAL(38, 2)) AS guest_net_revenue
FROM stats
