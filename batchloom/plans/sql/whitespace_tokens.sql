-- One row per whitespace token with its 0-based position in the line.
WITH t AS (SELECT file_name, line_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM corpus_lines)
SELECT file_name, line_offset, (unnest(range(len(toks))))::INTEGER AS position, unnest(toks) AS token
FROM t
