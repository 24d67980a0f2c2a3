-- Hops from the smallest node with a link to another one, by breadth-first search over distinct links.
WITH RECURSIVE e AS (
  SELECT DISTINCT src, dst FROM (SELECT src, unnest(targets) AS dst FROM link_lines) WHERE dst IS NOT NULL AND src <> dst),
reach(node, hops) USING KEY (node) AS (
  SELECT min(src), 0 FROM e HAVING min(src) IS NOT NULL
  UNION
  SELECT e.dst, min(r.hops) + 1 FROM reach r JOIN e ON e.src = r.node
  WHERE e.dst NOT IN (SELECT node FROM recurring.reach) GROUP BY e.dst)
SELECT node, hops FROM reach
