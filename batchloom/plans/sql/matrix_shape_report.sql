-- Per source file: cells, repeated cells and the row and column index ranges.
WITH c AS (SELECT file_name, row_id, col_id, count(*) AS n FROM matrix_cells
           WHERE row_id IS NOT NULL AND col_id IS NOT NULL AND cell_value IS NOT NULL
           GROUP BY file_name, row_id, col_id)
SELECT file_name, sum(n)::BIGINT AS cells, count(*)::BIGINT AS distinct_cells,
       sum(n - 1)::BIGINT AS repeated_cells,
       min(row_id) AS min_row, max(row_id) AS max_row, min(col_id) AS min_col, max(col_id) AS max_col
FROM c GROUP BY file_name
