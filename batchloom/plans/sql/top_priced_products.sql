-- The ten most expensive product rows, numbered lowest first.
WITH best AS (SELECT product_id, price, code FROM products WHERE price IS NOT NULL ORDER BY price DESC, product_id LIMIT 10)
SELECT (row_number() OVER (ORDER BY price, product_id))::INTEGER AS position, product_id, price, code FROM best
