-- Per line: token count, UTF-16 length of the tokens, UTF-8 bytes of the line.
WITH t AS (SELECT file_name, line_offset, line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM corpus_lines)
SELECT file_name, line_offset, len(toks)::INTEGER AS tokens,
       coalesce(list_sum(list_transform(toks, lambda x:
         length(x) + length(regexp_replace(x, '[^\x{10000}-\x{10FFFF}]', '', 'g')))), 0)::BIGINT AS utf16_units,
       strlen(line)::BIGINT AS bytes
FROM t
