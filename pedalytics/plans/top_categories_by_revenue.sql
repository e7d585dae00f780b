-- Top 10 categories by list-price revenue with sales line counts; unsold categories stay.
WITH sales AS (
    SELECT OrderNumber, ProductKey, OrderQuantity FROM order_lines
)
SELECT c.CategoryName AS categoryname,
       CAST(COUNT(s.OrderNumber) AS BIGINT) AS TotalTransactions,
       CAST(ROUND(ROUND(SUM(s.OrderQuantity * p.ProductPrice), 2), 0) AS DECIMAL(18,0)) AS Revenue
FROM product_categories c
LEFT JOIN product_subcategories sc ON sc.ProductCategoryKey = c.ProductCategoryKey
LEFT JOIN products p ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
LEFT JOIN sales s ON s.ProductKey = p.ProductKey
GROUP BY c.CategoryName
ORDER BY Revenue DESC NULLS LAST, categoryname
LIMIT 10
