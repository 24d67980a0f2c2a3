-- Code entries with their matching product rows, unused entries kept.
SELECT c.code, p.product_id, p.price, c.entry_id, c.name
FROM products p RIGHT JOIN code_names c ON p.code = c.code
