-- uses: accepted_lines
SELECT o.product_id, p.price AS list_price,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE o.unit_price < p.price) AS BIGINT) AS below_list_lines,
       CAST(COUNT(*) FILTER (WHERE o.unit_price > p.price) AS BIGINT) AS above_list_lines,
       AVG(CAST((p.price - o.unit_price) * 100 AS DOUBLE) / CAST(p.price AS DOUBLE)) FILTER (WHERE p.price > 0)
           AS avg_discount_percent
FROM accepted_lines o
JOIN products p ON p.product_id = o.product_id AND p.price IS NOT NULL
WHERE o.order_status IS DISTINCT FROM 'cancelled' AND o.product_id IS NOT NULL AND o.unit_price IS NOT NULL
GROUP BY o.product_id, p.price
