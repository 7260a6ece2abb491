-- Per daily file: counts of lines, null and malformed dates, off-date lines, repeats, acceptance.
WITH parsed AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(order_date, '\d{8}') THEN try_strptime(order_date, '%Y%m%d')::DATE
               WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                   THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE
           END AS parsed_date
    FROM daily_orders
),
per_file AS (
    SELECT file_date, MAX(landed_at) AS landed_at,
           COUNT(*) AS line_count,
           COUNT(*) FILTER (WHERE order_date IS NULL) AS null_date_count,
           COUNT(*) FILTER (WHERE order_date IS NOT NULL AND parsed_date IS NULL) AS malformed_date_count,
           COUNT(*) FILTER (WHERE parsed_date <> try_strptime(file_date, '%Y%m%d')::DATE) AS off_date_count,
           COUNT(*) FILTER (WHERE order_status = 'cancelled') AS cancelled_count
    FROM parsed GROUP BY file_date
),
distinct_rows AS (
    SELECT file_date, COUNT(*) AS distinct_count
    FROM (SELECT DISTINCT * FROM daily_orders) GROUP BY file_date
)
SELECT f.file_date, timezone('UTC', f.landed_at) AS landed_at,
       CAST(f.line_count AS BIGINT) AS line_count,
       CAST(f.null_date_count AS BIGINT) AS null_date_count,
       CAST(f.malformed_date_count AS BIGINT) AS malformed_date_count,
       CAST(f.off_date_count AS BIGINT) AS off_date_count,
       CAST(f.line_count - d.distinct_count AS BIGINT) AS exact_repeat_count,
       CAST(f.cancelled_count AS BIGINT) AS cancelled_count,
       f.malformed_date_count = 0 AS accepted
FROM per_file f JOIN distinct_rows d USING (file_date)
