-- Euclidean distance from every point to each of the eight starting centres.
WITH p AS (SELECT point_id, x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)),
c AS (SELECT * FROM (VALUES (0, -60::DOUBLE, -60::DOUBLE), (1, -60::DOUBLE, 0::DOUBLE), (2, -60::DOUBLE, 60::DOUBLE), (3, 0::DOUBLE, -60::DOUBLE), (4, 0::DOUBLE, 60::DOUBLE), (5, 60::DOUBLE, -60::DOUBLE), (6, 60::DOUBLE, 0::DOUBLE), (7, 60::DOUBLE, 60::DOUBLE)) AS t(cluster, cx, cy))
SELECT p.point_id, c.cluster::INTEGER AS cluster, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS distance FROM p CROSS JOIN c
