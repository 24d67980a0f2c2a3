-- Codes whose entries carry more than one distinct name, NULL counted as a name.
WITH c AS (
  SELECT code, name, entry_id, count(*) OVER (PARTITION BY code)::BIGINT AS entries,
         row_number() OVER (PARTITION BY code ORDER BY entry_id DESC) AS rn
  FROM code_names),
n AS (SELECT code, count(*)::BIGINT AS names FROM (SELECT DISTINCT code, name FROM code_names) GROUP BY code)
SELECT c.code, c.entries, n.names, c.name AS latest_name FROM c JOIN n ON c.code = n.code WHERE c.rn = 1 AND n.names > 1
