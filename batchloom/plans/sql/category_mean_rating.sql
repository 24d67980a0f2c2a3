-- Mean rating and number of entries per category tag.
WITH p AS (
  SELECT file_name, line_offset, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, '|'), '|') END AS f
  FROM video_lines),
v AS (
  SELECT file_name, line_offset, f[1] AS video_id, f[4] AS category,
         list_transform(list_filter(string_split(f[4], '&'), lambda x: x <> ''),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS tags,
         TRY_CAST(f[7] AS DOUBLE) AS rating,
         CASE WHEN len(f) > 9 THEN f[10:] ELSE []::VARCHAR[] END AS related
  FROM p WHERE len(f) >= 7 AND regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
m AS (SELECT tag, count(*)::BIGINT AS entries, avg(rating) AS mean FROM (SELECT unnest(tags) AS tag, rating FROM v) GROUP BY tag)
SELECT tag, entries, mean FROM m
