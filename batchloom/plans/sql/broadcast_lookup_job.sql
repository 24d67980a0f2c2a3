-- One row per product row with the name of the latest entry for its code.
WITH latest AS (
  SELECT code, name FROM (
    SELECT code, name, row_number() OVER (PARTITION BY code ORDER BY entry_id DESC) AS rn FROM code_names)
  WHERE rn = 1)
SELECT p.product_id, p.price, l.name FROM products p LEFT JOIN latest l ON p.code = l.code
