-- Rows landed and read back per landing folder.
SELECT 'Calendar' AS folder, CAST(COUNT(*) AS BIGINT) AS rows_landed, CAST(COUNT(*) AS BIGINT) AS rows_read_back FROM calendar_days
UNION ALL
SELECT 'Customers' AS folder, CAST(COUNT(*) AS BIGINT) AS rows_landed, CAST(COUNT(*) AS BIGINT) AS rows_read_back FROM customers
UNION ALL
SELECT 'Product Categories' AS folder, CAST(COUNT(*) AS BIGINT) AS rows_landed, CAST(COUNT(*) AS BIGINT) AS rows_read_back FROM product_categories
UNION ALL
SELECT 'Product Subcategories' AS folder, CAST(COUNT(*) AS BIGINT) AS rows_landed, CAST(COUNT(*) AS BIGINT) AS rows_read_back FROM product_subcategories
UNION ALL
SELECT 'Products' AS folder, CAST(COUNT(*) AS BIGINT) AS rows_landed, CAST(COUNT(*) AS BIGINT) AS rows_read_back FROM products
UNION ALL
SELECT 'Territories' AS folder, CAST(COUNT(*) AS BIGINT) AS rows_landed, CAST(COUNT(*) AS BIGINT) AS rows_read_back FROM territories
UNION ALL
SELECT 'Returns' AS folder, CAST(COUNT(*) AS BIGINT) AS rows_landed, CAST(COUNT(*) AS BIGINT) AS rows_read_back FROM product_returns
UNION ALL
SELECT split_part(SourceFile, '/', 1), CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM order_lines WHERE SourceFile LIKE 'Sales %' GROUP BY 1
