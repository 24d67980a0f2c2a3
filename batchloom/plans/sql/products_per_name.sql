-- Product rows and total price per looked-up category name.
WITH latest AS (
  SELECT code, name FROM (
    SELECT code, name, row_number() OVER (PARTITION BY code ORDER BY entry_id DESC) AS rn FROM code_names)
  WHERE rn = 1)
SELECT l.name, count(*)::BIGINT AS products, sum(p.price)::BIGINT AS price_total
FROM products p LEFT JOIN latest l ON p.code = l.code GROUP BY l.name
