-- A first load inserts every row, and a second updates every row.
-- uses: dimension_sizes
SELECT 1 AS run_no, table_name, row_count AS inserted, 0::BIGINT AS updated, row_count AS stored_rows
FROM dimension_sizes
UNION ALL
SELECT 2, table_name, 0, row_count, row_count FROM dimension_sizes
