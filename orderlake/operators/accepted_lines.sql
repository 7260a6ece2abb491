-- Daily order lines of accepted files, with the parsed order date and the file's day.
WITH parsed AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(order_date, '\d{8}') THEN try_strptime(order_date, '%Y%m%d')::DATE
               WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                   THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE
           END AS parsed_date,
           try_strptime(file_date, '%Y%m%d')::DATE AS file_day
    FROM daily_orders
)
SELECT * FROM parsed
WHERE file_date NOT IN (SELECT file_date FROM parsed WHERE order_date IS NOT NULL AND parsed_date IS NULL)
