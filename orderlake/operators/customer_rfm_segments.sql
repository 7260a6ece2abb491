-- uses: clean_orders
WITH lines AS (
    SELECT * FROM clean_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
per_customer AS (
    SELECT customer_id,
           CAST((SELECT MAX(order_date) FROM lines) + 1 - MAX(order_date) AS INTEGER) AS recency_days,
           CAST(COUNT(DISTINCT order_id) AS BIGINT) AS frequency,
           CAST(COALESCE(SUM(order_total) FILTER (WHERE NOT is_returned), 0) AS DECIMAL(38, 2)) AS monetary
    FROM lines
    GROUP BY customer_id
),
scored AS (
    SELECT *,
           CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
           CAST(NTILE(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
           CAST(NTILE(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
    FROM per_customer
)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       r_score * 100 + f_score * 10 + m_score AS rfm
FROM scored
