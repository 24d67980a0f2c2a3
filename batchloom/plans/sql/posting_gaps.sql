-- Per word and file, the differences between neighbouring offsets by their number of binary digits.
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
o AS (
SELECT word, file_name,
       (line_offset + coalesce(sum(step) OVER (PARTITION BY file_name, line_offset ORDER BY pos
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS "offset"
FROM s),
g AS (SELECT *, "offset" - lag("offset") OVER (PARTITION BY word, file_name ORDER BY "offset") AS gap FROM o),
b AS (
  SELECT word, file_name, CASE WHEN gap = 0 THEN 0 ELSE length(bin(gap)) END::INTEGER AS bits,
         count(*) AS gaps, min("offset") AS first_offset
  FROM g GROUP BY ALL)
SELECT word, file_name, sum(gaps)::BIGINT AS postings, min(first_offset) AS first_offset,
       coalesce(list({'bits': bits, 'gaps': gaps} ORDER BY bits) FILTER (WHERE bits IS NOT NULL), []) AS gaps_by_bits
FROM b GROUP BY ALL
