-- Line counts and revenue per subcategory name, sold subcategories only.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
)
SELECT sc.SubcategoryName AS subcategoryname,
       CAST(COUNT(s.OrderNumber) AS BIGINT) AS TotalTransactions,
       CAST(ROUND(ROUND(SUM(s.OrderQuantity * p.ProductPrice), 2), 0) AS DECIMAL(18,0)) AS Revenue
FROM product_categories c
LEFT JOIN product_subcategories sc ON sc.ProductCategoryKey = c.ProductCategoryKey
LEFT JOIN products p ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
LEFT JOIN sales s ON s.ProductKey = p.ProductKey
GROUP BY sc.SubcategoryName
HAVING COUNT(s.OrderNumber) > 0
