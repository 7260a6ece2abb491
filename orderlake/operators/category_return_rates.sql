-- uses: clean_orders
WITH stats AS (
    SELECT category,
           COUNT(*) AS lines,
           COUNT(*) FILTER (WHERE is_returned) AS returned_lines,
           SUM(quantity) AS units,
           COALESCE(SUM(quantity) FILTER (WHERE is_returned), 0) AS returned_units
    FROM clean_orders
    GROUP BY category
)
SELECT category, CAST(lines AS BIGINT) AS lines, CAST(returned_lines AS BIGINT) AS returned_lines,
       CAST((returned_lines * 20000 + lines) // (2 * lines) AS DECIMAL(38, 2)) * 0.01 AS line_return_rate_percent,
       CAST(units AS BIGINT) AS units, CAST(returned_units AS BIGINT) AS returned_units,
       CAST((returned_units * 20000 + units) // (2 * NULLIF(units, 0)) AS DECIMAL(38, 2)) * 0.01
           AS unit_return_rate_percent
FROM stats
