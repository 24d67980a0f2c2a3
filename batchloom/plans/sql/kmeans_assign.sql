-- Nearest starting centre of each point, ties to the lowest index.
WITH p AS (SELECT point_id, x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)),
c0 AS (SELECT * FROM (VALUES (0, -60::DOUBLE, -60::DOUBLE), (1, -60::DOUBLE, 0::DOUBLE), (2, -60::DOUBLE, 60::DOUBLE), (3, 0::DOUBLE, -60::DOUBLE), (4, 0::DOUBLE, 60::DOUBLE), (5, 60::DOUBLE, -60::DOUBLE), (6, 60::DOUBLE, 0::DOUBLE), (7, 60::DOUBLE, 60::DOUBLE)) AS t(cluster, cx, cy)),
a1 AS (SELECT point_id, x, y, cluster, d FROM (SELECT p.point_id, p.x, p.y, c.cluster, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS d, row_number() OVER (PARTITION BY p.point_id ORDER BY sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)), c.cluster) AS rn FROM p CROSS JOIN c0 c) WHERE rn = 1),
c1 AS (SELECT c.cluster, coalesce(m.x, c.cx) AS cx, coalesce(m.y, c.cy) AS cy, coalesce(m.n, 0)::BIGINT AS n FROM c0 c LEFT JOIN (SELECT cluster, avg(x) AS x, avg(y) AS y, count(*) AS n FROM a1 GROUP BY cluster) m ON m.cluster = c.cluster)
SELECT point_id, cluster::INTEGER AS cluster, d AS distance FROM a1
