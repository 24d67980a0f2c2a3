-- Records and total, median and highest salary per department.
WITH p AS (
  SELECT file_name, line_offset, line,
         list_transform(list_filter(string_split(line, '|'), lambda x: x <> ''),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM staff_lines),
q AS (
  SELECT file_name, line_offset, line,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS emp_id,
         f[2] AS dept_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS salary,
         f[4] AS emp_info
  FROM p WHERE len(f) >= 4),
v AS (SELECT * FROM q WHERE emp_id IS NOT NULL AND salary IS NOT NULL)
SELECT dept_id, count(*) AS records, sum(salary)::BIGINT AS total_salary, median(salary)::DOUBLE AS median_salary, max(salary) AS top_salary
FROM v GROUP BY dept_id
