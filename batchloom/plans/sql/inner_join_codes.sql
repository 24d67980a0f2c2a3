-- Every matching (product row, code entry) pair on the exact code.
SELECT p.code, p.product_id, p.price, c.entry_id, c.name
FROM products p JOIN code_names c ON p.code = c.code
