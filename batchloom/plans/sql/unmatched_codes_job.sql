-- Product codes without an exact entry, with the known codes equal but for outer blanks and ASCII case.
WITH k AS (SELECT DISTINCT code, translate(regexp_replace(code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose FROM code_names WHERE code IS NOT NULL),
p AS (SELECT code, count(*) AS products, translate(regexp_replace(code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
      FROM products WHERE code IS NULL OR code NOT IN (SELECT code FROM k) GROUP BY code)
SELECT p.code, any_value(p.products) AS products, coalesce(list(k.code ORDER BY k.code) FILTER (k.code IS NOT NULL), []) AS candidates
FROM p LEFT JOIN k ON k.loose = p.loose GROUP BY p.code
