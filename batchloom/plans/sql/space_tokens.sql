-- One row per single-space piece, empty pieces kept except trailing ones.
WITH t AS (
  SELECT file_name, line_offset,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM corpus_lines)
SELECT file_name, line_offset, (unnest(range(len(parts))))::INTEGER AS position, unnest(parts) AS piece
FROM t
