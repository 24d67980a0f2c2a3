-- Thirty rounds of the rank recurrence.
WITH e AS (SELECT src, dst FROM (SELECT src, unnest(targets) AS dst FROM link_lines WHERE targets IS NOT NULL) WHERE dst IS NOT NULL),
nodes AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
n AS (SELECT count(*)::DOUBLE AS n FROM nodes),
w AS (SELECT e.src, e.dst, 1.0::DOUBLE / d.deg AS w FROM e JOIN (SELECT src, count(*)::DOUBLE AS deg FROM e GROUP BY src) d ON e.src = d.src),
r0 AS (SELECT node, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM nodes),
r1 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r0 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r0 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r2 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r1 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r1 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r3 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r2 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r2 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r4 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r3 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r3 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r5 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r4 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r4 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r6 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r5 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r5 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r7 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r6 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r6 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r8 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r7 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r7 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r9 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r8 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r8 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r10 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r9 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r9 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r11 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r10 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r10 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r12 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r11 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r11 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r13 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r12 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r12 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r14 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r13 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r13 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r15 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r14 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r14 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r16 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r15 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r15 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r17 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r16 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r16 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r18 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r17 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r17 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r19 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r18 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r18 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r20 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r19 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r19 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r21 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r20 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r20 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r22 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r21 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r21 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r23 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r22 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r22 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r24 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r23 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r23 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r25 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r24 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r24 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r26 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r25 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r25 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r27 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r26 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r26 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r28 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r27 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r27 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r29 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r28 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r28 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node),
r30 AS (SELECT r.node, coalesce(0.15::DOUBLE / (SELECT n FROM n) + 0.85::DOUBLE * c.s, r.rank) AS rank FROM r29 r LEFT JOIN (SELECT w.dst, sum(w.w * q.rank) AS s FROM w JOIN r29 q ON w.src = q.node GROUP BY w.dst) c ON c.dst = r.node)
SELECT node, rank FROM r30 WHERE node IN (SELECT dst FROM e)
