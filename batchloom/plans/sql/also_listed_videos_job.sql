-- The five ids found with each id in most videos' lists of related ids.
WITH f AS (SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, '|') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, '|'), '|') END AS f FROM video_lines),
m AS (SELECT DISTINCT * FROM (SELECT f[1] AS lister, unnest(f[10:]) AS id FROM f WHERE len(f) >= 10) WHERE id <> ''),
c AS (SELECT a.id, b.id AS other_id, count(*) AS lists FROM m a JOIN m b ON a.lister = b.lister AND a.id <> b.id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lists DESC, other_id)::INTEGER AS position FROM c)
SELECT id AS video_id, position, other_id, lists FROM r WHERE position <= 5
