-- Full outer join of product rows and code entries on the exact code.
SELECT CASE WHEN p.product_id IS NOT NULL THEN p.code ELSE c.code END AS code,
       p.product_id, p.price, c.entry_id, c.name
FROM products p FULL JOIN code_names c ON p.code = c.code
