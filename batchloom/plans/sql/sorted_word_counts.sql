-- Word counts with each word's place in binary order.
WITH c AS (
  SELECT word, count(*)::BIGINT AS count
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
  GROUP BY word)
SELECT row_number() OVER (ORDER BY word)::BIGINT AS position, word, count FROM c
