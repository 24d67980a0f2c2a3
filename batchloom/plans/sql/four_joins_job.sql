-- The inner, left, right and full joins of products and codes, tagged by kind.
WITH f AS (
  SELECT CASE WHEN p.product_id IS NOT NULL THEN p.code ELSE c.code END AS code,
         p.product_id, p.price, c.entry_id, c.name
  FROM products p FULL JOIN code_names c ON p.code = c.code)
SELECT 'inner' AS join_kind, code, product_id, price, name FROM f WHERE product_id IS NOT NULL AND entry_id IS NOT NULL
UNION ALL SELECT 'left', code, product_id, price, name FROM f WHERE product_id IS NOT NULL
UNION ALL SELECT 'right', code, product_id, price, name FROM f WHERE entry_id IS NOT NULL
UNION ALL SELECT 'full', code, product_id, price, name FROM f
