-- Rows of the fact and of the customers, and how many of them have a partner in the other table.
WITH fact AS (SELECT CustomerKey FROM order_lines UNION ALL SELECT NULL FROM product_returns)
SELECT 'fact_sales' AS table_name, COUNT(*) AS rows, 0 AS split_keys,
       COUNT(*) FILTER (CustomerKey IN (SELECT CustomerKey FROM customers)) AS matched_rows
FROM fact
UNION ALL
SELECT 'dim_customers', COUNT(*), 0,
       COUNT(*) FILTER (CustomerKey IN (SELECT CustomerKey FROM order_lines WHERE CustomerKey IS NOT NULL))
FROM customers
