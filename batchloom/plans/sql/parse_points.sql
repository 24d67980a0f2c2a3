-- Points with finite coordinates as [x, y].
SELECT point_id, [x, y] AS features FROM points
WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
