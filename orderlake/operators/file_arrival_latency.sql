-- Per daily file: arrival time and hours after the UTC midnight that ends its day.
SELECT file_date, timezone('UTC', MAX(landed_at)) AS landed_at,
       (epoch(MAX(landed_at)) - epoch(CAST(try_strptime(file_date, '%Y%m%d')::DATE + 1 AS TIMESTAMP))) / 3600.0
           AS hours_after_day_end,
       CAST(COUNT(*) AS BIGINT) AS lines,
       (epoch(MAX(landed_at)) - epoch(CAST(try_strptime(file_date, '%Y%m%d')::DATE + 1 AS TIMESTAMP))) / 3600.0 > 24
           AS late_file
FROM daily_orders
GROUP BY file_date
