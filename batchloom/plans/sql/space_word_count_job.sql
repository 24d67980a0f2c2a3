-- Word counts over pieces split on single spaces; trailing empty pieces are dropped.
WITH pieces AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM corpus_lines)
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(parts) AS word FROM pieces)
GROUP BY word
