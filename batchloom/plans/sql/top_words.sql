-- The 25 most frequent whitespace tokens, ties to the smaller word.
WITH c AS (
  SELECT word, count(*)::BIGINT AS count
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
  GROUP BY word)
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 25
