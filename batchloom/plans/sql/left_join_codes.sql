-- Product rows with their matching entries, unmatched products kept.
SELECT p.code, p.product_id, p.price, c.entry_id, c.name
FROM products p LEFT JOIN code_names c ON p.code = c.code
