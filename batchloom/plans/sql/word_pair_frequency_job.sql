-- Neighbouring words of every line, and how often the second follows the first.
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM corpus_lines),
p AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM t WHERE len(w) > 1),
c AS (SELECT word, next_word, count(*) AS count FROM p GROUP BY ALL)
SELECT word, next_word, count, count / sum(count) OVER (PARTITION BY word)::DOUBLE AS share FROM c
