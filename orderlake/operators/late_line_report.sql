-- uses: accepted_lines
SELECT parsed_date AS order_date,
       CAST(COUNT(*) FILTER (WHERE file_day = parsed_date) AS BIGINT) AS on_time_lines,
       CAST(COUNT(*) FILTER (WHERE file_day > parsed_date) AS BIGINT) AS late_lines,
       CAST(COUNT(*) FILTER (WHERE file_day < parsed_date) AS BIGINT) AS early_lines,
       CAST(MAX(file_day - parsed_date) FILTER (WHERE file_day > parsed_date) AS INTEGER) AS max_days_late
FROM accepted_lines
WHERE parsed_date IS NOT NULL
GROUP BY parsed_date
