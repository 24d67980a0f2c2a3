-- One row per exact code: the entry with the largest entry_id, and how many entries it has.
SELECT code, entry_id, name, entries FROM (
  SELECT code, entry_id, name, count(*) OVER (PARTITION BY code)::BIGINT AS entries,
         row_number() OVER (PARTITION BY code ORDER BY entry_id DESC) AS rn
  FROM code_names)
WHERE rn = 1
