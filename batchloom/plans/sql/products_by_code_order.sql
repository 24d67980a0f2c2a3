-- Place of each product row within its code group, by price descending with NULL last.
SELECT code, product_id, price,
       row_number() OVER (PARTITION BY code ORDER BY price DESC NULLS LAST, product_id)::BIGINT AS position
FROM products
