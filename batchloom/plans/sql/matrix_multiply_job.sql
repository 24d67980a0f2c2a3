-- Sparse product A times B.
WITH cells AS (SELECT file_name, row_id, col_id, cell_value AS value FROM matrix_cells
               WHERE row_id IS NOT NULL AND col_id IS NOT NULL AND cell_value IS NOT NULL),
a AS (SELECT row_id, col_id, value FROM cells WHERE file_name = 'matrix_a'),
b AS (SELECT row_id, col_id, value FROM cells WHERE file_name = 'matrix_b')
SELECT a.row_id, b.col_id, sum(a.value * b.value)::BIGINT AS value FROM a JOIN b ON a.col_id = b.row_id GROUP BY a.row_id, b.col_id
