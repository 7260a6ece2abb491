-- uses: clean_orders
WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_id FROM clean_orders WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
edges AS (
    SELECT DISTINCT a.product_id AS src, b.product_id AS dst
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
),
reach(node, label) AS (
    SELECT DISTINCT product_id, product_id FROM items
    UNION
    SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node
),
labels AS (
    SELECT node, MIN(label) AS component_id FROM reach GROUP BY node
)
SELECT node AS product_id, component_id,
       CAST(COUNT(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM labels
