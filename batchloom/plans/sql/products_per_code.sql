-- Product rows and distinct ids per exact code.
SELECT code, count(*)::BIGINT AS products, count(DISTINCT product_id)::BIGINT AS distinct_ids
FROM products GROUP BY code
