-- Genre occurrences over valid movie lines.
WITH s AS (SELECT file_name, line_offset, line, string_split(line, '::') AS parts FROM movie_lines),
p AS (
  SELECT file_name, line_offset, line,
         CASE WHEN line = '' THEN [''] ELSE list_slice(parts, 1,
              coalesce(list_max(list_transform(range(1, len(parts) + 1), lambda i: CASE WHEN parts[i] <> '' THEN i ELSE 0 END)), 0)) END AS f
  FROM s),
v AS (
  SELECT file_name, line_offset, f[1] AS movie_id, f[2] AS title,
         list_filter(string_split(f[3], '|'), lambda x: x <> '') AS genres
  FROM p WHERE len(f) >= 3)
SELECT genre, count(*)::BIGINT AS count FROM (SELECT unnest(genres) AS genre FROM v) GROUP BY genre
