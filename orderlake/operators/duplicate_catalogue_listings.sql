-- Catalogue rows whose product id is listed more than once.
SELECT p.product_id, p.product_name, p.category, p.price, c.listing_count
FROM products p
JOIN (SELECT product_id, CAST(COUNT(*) AS BIGINT) AS listing_count FROM products
      WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1) c
  ON p.product_id = c.product_id
