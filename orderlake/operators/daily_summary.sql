-- uses: daily_revenue
WITH dates AS (
    SELECT DISTINCT
           CASE
               WHEN regexp_full_match(run_date, '\d{8}') THEN try_strptime(run_date, '%Y%m%d')::DATE
               WHEN regexp_full_match(run_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE
           END AS run_day
    FROM load_runs
)
SELECT strftime(d.run_day, '%Y-%m-%d') AS date,
       CASE WHEN r.order_date IS NOT NULL THEN CAST(r.total_daily_revenue AS DOUBLE) ELSE 0.0 END AS total_revenue,
       CASE WHEN r.order_date IS NOT NULL THEN r.top_category ELSE 'N/A' END AS top_category,
       CASE WHEN r.order_date IS NOT NULL THEN 'Success' ELSE 'No data processed' END AS status
FROM dates d
LEFT JOIN daily_revenue r ON r.order_date = d.run_day
WHERE d.run_day IS NOT NULL
