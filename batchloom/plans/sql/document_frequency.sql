-- Files containing each index word and its number of postings.
WITH t AS (
  SELECT file_name, line_offset,
         list_transform(regexp_extract_all(line, '[^ \t\n\r\f]+'),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS words
  FROM corpus_lines),
e AS (
  SELECT file_name, line_offset, unnest(range(len(words))) AS pos, unnest(words) AS word FROM t),
s AS (
  SELECT file_name, line_offset, pos, word,
         length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) + 1 AS step
  FROM e),
o AS (SELECT word, file_name,
       (line_offset + coalesce(sum(step) OVER (PARTITION BY file_name, line_offset ORDER BY pos
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS "offset"
FROM s)
SELECT word, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS postings
FROM o GROUP BY word
