-- uses: clean_orders, accepted_lines
WITH reported AS (
    SELECT date_trunc('month', order_date)::DATE AS month, COALESCE(SUM(order_total) FILTER (WHERE NOT is_returned), 0) AS total
    FROM clean_orders GROUP BY 1
),
numbered AS (
    SELECT date_trunc('month', parsed_date)::DATE AS month, CASE WHEN order_status = 'returned' THEN 0 ELSE COALESCE(CAST(qty AS DECIMAL(18, 0)) * unit_price, 0) END AS amount,
           lower(trim(order_status, ' ')) IN ('cancelled', 'returned') AS misread,
           ROW_NUMBER() OVER (PARTITION BY order_id, order_date, product_id, qty, unit_price, user_id, order_status) AS copy
    FROM accepted_lines
    WHERE order_status IS DISTINCT FROM 'cancelled'
),
parts AS (
    SELECT month, SUM(amount) AS once, COALESCE(SUM(amount) FILTER (WHERE copy > 1), 0) AS repeated,
           COALESCE(SUM(amount) FILTER (WHERE copy = 1 AND misread), 0) AS misread
    FROM numbered GROUP BY month
)
SELECT r.month, CAST(r.total AS DECIMAL(38, 2)) AS reported_revenue, CAST(r.total - p.once AS DECIMAL(38, 2)) AS listing_copies_revenue,
       CAST(p.repeated AS DECIMAL(38, 2)) AS repeated_lines_revenue, CAST(p.misread AS DECIMAL(38, 2)) AS misread_status_revenue,
       CAST(p.once - p.repeated - p.misread AS DECIMAL(38, 2)) AS corrected_revenue
FROM reported r JOIN parts p ON r.month IS NOT DISTINCT FROM p.month
