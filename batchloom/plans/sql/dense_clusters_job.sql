-- DBSCAN by comparing all points: radius 1.0005, five points make a core point.
WITH RECURSIVE p AS (SELECT point_id, x, y FROM points WHERE isfinite(x) AND isfinite(y)),
near AS (SELECT a.point_id AS a, b.point_id AS b FROM p a JOIN p b
         ON b.x BETWEEN a.x - 1.001 AND a.x + 1.001 AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1.0005 * 1.0005::DOUBLE),
core AS (SELECT a AS point_id FROM near GROUP BY a HAVING count(*) >= 5),
e AS (SELECT a, b FROM near WHERE a IN (SELECT point_id FROM core) AND b IN (SELECT point_id FROM core)),
g(node, cluster) USING KEY (node) AS (
  SELECT point_id, point_id FROM core
  UNION
  SELECT e.b, min(g.cluster) FROM g JOIN e ON e.a = g.node JOIN recurring.g AS now ON now.node = e.b
  WHERE g.cluster < now.cluster GROUP BY e.b)
SELECT point_id, true AS core, cluster FROM core JOIN g ON node = point_id
UNION ALL
SELECT point_id, false, min(cluster) FROM p LEFT JOIN near ON a = point_id LEFT JOIN g ON node = b
WHERE point_id NOT IN (SELECT point_id FROM core) GROUP BY point_id
