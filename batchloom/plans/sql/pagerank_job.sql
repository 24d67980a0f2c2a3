-- Three rounds of the damped rank recurrence; nodes with in-edges.
WITH e AS (SELECT src, dst FROM (SELECT src, unnest(targets) AS dst FROM link_lines WHERE targets IS NOT NULL) WHERE dst IS NOT NULL),
nodes AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
n AS (SELECT count(*)::DOUBLE AS n FROM nodes),
w AS (SELECT e.src, e.dst, 1.0::DOUBLE / d.deg AS w FROM e JOIN (SELECT src, count(*)::DOUBLE AS deg FROM e GROUP BY src) d ON e.src = d.src),
r0 AS (SELECT node, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM nodes),
r1 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r0 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r0 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r2 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r1 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r1 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r3 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r2 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r2 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node)
SELECT node, rank FROM r3 WHERE node IN (SELECT dst FROM e)
