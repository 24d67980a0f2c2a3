-- The ten most expensive product rows with their latest category names.
WITH latest AS (
  SELECT code, name FROM (
    SELECT code, name, row_number() OVER (PARTITION BY code ORDER BY entry_id DESC) AS rn FROM code_names)
  WHERE rn = 1),
best AS (SELECT product_id, price, code FROM products WHERE price IS NOT NULL ORDER BY price DESC, product_id LIMIT 10)
SELECT (row_number() OVER (ORDER BY b.price DESC, b.product_id))::INTEGER AS rank, b.product_id, b.price, b.code, l.name
FROM best b LEFT JOIN latest l ON b.code = l.code
