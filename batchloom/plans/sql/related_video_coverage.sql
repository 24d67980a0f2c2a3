-- Per video line with related ids: how many there are and how many are field 1 of some line.
WITH p AS (
  SELECT file_name, line_offset,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, '|'), '|') END AS f
  FROM video_lines),
ids AS (SELECT DISTINCT f[1] AS rid FROM p WHERE f[1] IS NOT NULL AND f[1] <> ''),
rel AS (SELECT file_name, line_offset, f[1] AS video_id, unnest(f[10:]) AS rid FROM p WHERE len(f) >= 10)
SELECT rel.file_name, rel.line_offset, rel.video_id, count(*)::BIGINT AS related, count(ids.rid)::BIGINT AS known
FROM rel LEFT JOIN ids ON rel.rid = ids.rid
WHERE rel.rid <> ''
GROUP BY rel.file_name, rel.line_offset, rel.video_id
