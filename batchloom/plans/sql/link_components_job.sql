-- Smallest node of every group, spread over links in both directions until nothing changes.
WITH RECURSIVE l AS (SELECT DISTINCT src, dst FROM (SELECT src, unnest(targets) AS dst FROM link_lines) WHERE dst IS NOT NULL),
e AS (SELECT src AS a, dst AS b FROM l UNION SELECT dst, src FROM l),
g(node, group_id) USING KEY (node) AS (
  SELECT node, node FROM (SELECT src AS node FROM link_lines UNION SELECT dst FROM l)
  UNION
  SELECT e.b, min(g.group_id) FROM g JOIN e ON e.a = g.node JOIN recurring.g AS now ON now.node = e.b
  WHERE g.group_id < now.group_id GROUP BY e.b)
SELECT node, group_id, count(*) OVER (PARTITION BY group_id) AS group_nodes FROM g
