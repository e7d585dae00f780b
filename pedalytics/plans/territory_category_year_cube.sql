-- Units and revenue for every combination of country, category and year.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
),
hier AS (
    SELECT p.ProductKey, p.ProductName, p.ProductPrice, p.ProductCost, p.ProductSubcategoryKey,
           sc.SubcategoryName, c.ProductCategoryKey, c.CategoryName
    FROM products p
    JOIN product_subcategories sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
    JOIN product_categories c ON c.ProductCategoryKey = sc.ProductCategoryKey
)
SELECT t.Country, h.CategoryName, CAST(year(s.OrderDate) AS INTEGER) AS Year,
       CAST(COALESCE(SUM(s.OrderQuantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(s.OrderQuantity * h.ProductPrice), 0) AS DECIMAL(22,4)) AS revenue
FROM sales s JOIN territories t ON t.SalesTerritoryKey = s.TerritoryKey JOIN hier h ON h.ProductKey = s.ProductKey
WHERE s.OrderDate IS NOT NULL
GROUP BY CUBE (t.Country, h.CategoryName, CAST(year(s.OrderDate) AS INTEGER))
