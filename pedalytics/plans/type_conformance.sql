-- Values present and values failing conversion per checked raw column.
WITH c AS (
SELECT 'order_lines' AS table_name, 'OrderDate' AS column_name, CAST(COUNT(OrderDate) AS BIGINT) AS present, CAST(COUNT(*) FILTER (WHERE OrderDate IS NOT NULL AND (CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END) IS NULL) AS BIGINT) AS failed FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'StockDate' AS column_name, CAST(COUNT(StockDate) AS BIGINT) AS present, CAST(COUNT(*) FILTER (WHERE StockDate IS NOT NULL AND (CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END) IS NULL) AS BIGINT) AS failed FROM order_lines
UNION ALL
SELECT 'product_returns' AS table_name, 'ReturnDate' AS column_name, CAST(COUNT(ReturnDate) AS BIGINT) AS present, CAST(COUNT(*) FILTER (WHERE ReturnDate IS NOT NULL AND (CASE WHEN regexp_full_match(trim(ReturnDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ReturnDate), '%m/%d/%Y') AS DATE) END) IS NULL) AS BIGINT) AS failed FROM product_returns
UNION ALL
SELECT 'customers' AS table_name, 'BirthDate' AS column_name, CAST(COUNT(BirthDate) AS BIGINT) AS present, CAST(COUNT(*) FILTER (WHERE BirthDate IS NOT NULL AND (CASE WHEN regexp_full_match(trim(BirthDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(BirthDate), '%m/%d/%Y') AS DATE) END) IS NULL) AS BIGINT) AS failed FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'AnnualIncome' AS column_name, CAST(COUNT(AnnualIncome) AS BIGINT) AS present, CAST(COUNT(*) FILTER (WHERE AnnualIncome IS NOT NULL AND NOT regexp_full_match(trim(AnnualIncome), '(\$[0-9]{1,3}(,[0-9]{3})*|[0-9]+)')) AS BIGINT) AS failed FROM customers
UNION ALL
SELECT 'calendar_days' AS table_name, 'Date' AS column_name, CAST(COUNT(Date) AS BIGINT) AS present, CAST(COUNT(*) FILTER (WHERE Date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(Date), '%m/%d/%Y') AS DATE) END) IS NULL) AS BIGINT) AS failed FROM calendar_days
)
SELECT *, CASE WHEN present <> 0 THEN CAST(failed AS DOUBLE) / present END AS failed_share FROM c
