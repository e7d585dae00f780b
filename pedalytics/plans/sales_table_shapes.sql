-- Rows and data columns of each yearly sales folder.
SELECT split_part(SourceFile, '/', 1) AS folder, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(8 AS INTEGER) AS column_count
FROM order_lines GROUP BY 1
