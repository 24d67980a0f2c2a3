-- The ten most viewed videos of every category; ties go to the smaller id.
WITH f AS (SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, '|') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, '|'), '|') END AS f FROM video_lines),
v AS (SELECT f[1] AS video_id, TRY_CAST(f[6] AS BIGINT) AS views, unnest(list_filter(string_split(f[4], '&'), lambda x: x <> '')) AS piece
      FROM f WHERE len(f) >= 6 AND regexp_full_match(f[6], '[+-]?[0-9]+')),
c AS (SELECT regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category, video_id, max(views) AS views FROM v WHERE views IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY views DESC, video_id)::INTEGER AS position FROM c)
SELECT category, position, video_id, views FROM r WHERE position <= 10
