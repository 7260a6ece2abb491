-- Outcome of every requested daily load, decided from the runs and the files.
WITH files AS (
    SELECT try_strptime(file_date, '%Y%m%d')::DATE AS day,
           COUNT(*) FILTER (WHERE order_date IS NOT NULL AND (CASE
               WHEN regexp_full_match(order_date, '\d{8}') THEN try_strptime(order_date, '%Y%m%d')::DATE
               WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                   THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE
           END) IS NULL) = 0 AS accepted
    FROM daily_orders
    GROUP BY file_date
),
runs AS (
    SELECT run_id, run_date,
           CASE
               WHEN regexp_full_match(run_date, '\d{8}') THEN try_strptime(run_date, '%Y%m%d')::DATE
               WHEN regexp_full_match(run_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE
           END AS day,
           COALESCE(on_missing, 'skip') AS on_missing,
           triggered_at
    FROM load_runs
)
SELECT r.run_id, r.run_date, r.day, r.on_missing, r.triggered_at,
       CASE
           WHEN r.day IS NULL THEN 'failed'
           WHEN f.accepted IS NULL AND r.on_missing = 'clear' THEN 'cleared'
           WHEN f.accepted IS NULL THEN 'skipped'
           WHEN f.accepted THEN 'loaded'
           ELSE 'failed'
       END AS outcome
FROM runs r
LEFT JOIN files f ON f.day = r.day
