-- Whitespace word counts per file.
SELECT file_name, word, count(*)::BIGINT AS count
FROM (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY file_name, word
