-- Rows of each published star table.
WITH hier AS (
    SELECT p.ProductKey, p.ProductName, p.ProductPrice, p.ProductCost, p.ProductSubcategoryKey,
           sc.SubcategoryName, c.ProductCategoryKey, c.CategoryName
    FROM products p
    JOIN product_subcategories sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
    JOIN product_categories c ON c.ProductCategoryKey = sc.ProductCategoryKey
)
SELECT 'fact_sales' AS table_name, CAST((SELECT COUNT(*) FROM order_lines) + (SELECT COUNT(*) FROM product_returns) AS BIGINT) AS rows
UNION ALL
SELECT 'dim_products', CAST(COUNT(*) AS BIGINT) FROM hier
UNION ALL
SELECT 'dim_customers', CAST(COUNT(*) AS BIGINT) FROM customers
UNION ALL
SELECT 'dim_territories', CAST(COUNT(*) AS BIGINT) FROM territories
UNION ALL
SELECT 'dim_calendar', CAST(COUNT(*) AS BIGINT) FROM calendar_days
