-- uses: clean_orders
WITH banded AS (
    SELECT product_id, CASE WHEN quantity >= 20 THEN 20 WHEN quantity >= 5 THEN 5 ELSE 1 END AS band,
           COUNT(*) AS n, COUNT(*) FILTER (WHERE is_returned) AS r
    FROM clean_orders WHERE product_id IS NOT NULL AND quantity >= 1 GROUP BY ALL
)
SELECT b.product_id, CAST(b.band AS BIGINT) AS min_quantity, b.n AS lines, b.r AS returned_lines,
       CAST((b.r * 20000 + b.n) // (2 * b.n) AS DECIMAL(38, 2)) * 0.01 AS return_rate_percent,
       CAST((SUM(s.r) * 20000 + SUM(s.n)) // (2 * SUM(s.n)) AS DECIMAL(38, 2)) * 0.01 AS smaller_orders_rate_percent
FROM banded b LEFT JOIN banded s ON s.product_id = b.product_id AND s.band < b.band
GROUP BY b.product_id, b.band, b.n, b.r
