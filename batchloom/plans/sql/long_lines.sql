-- Lines with at least four whitespace tokens.
SELECT file_name, line_offset, line, len(regexp_extract_all(line, '[^ \t\n\r\f]+'))::INTEGER AS tokens
FROM corpus_lines
WHERE len(regexp_extract_all(line, '[^ \t\n\r\f]+')) >= 4
