-- Occurrences times the logarithm of the share of files with the word.
WITH t AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines),
c AS (SELECT file_name, word, count(*) AS occurrences FROM t GROUP BY ALL),
d AS (SELECT word, count(*) AS files FROM c GROUP BY ALL)
SELECT file_name, word, occurrences, files, occurrences * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / files::DOUBLE) AS tfidf
FROM c JOIN d USING (word)
