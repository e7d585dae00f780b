-- Units per category and year across twelve month columns.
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
SELECT h.CategoryName, CAST(year(s.OrderDate) AS INTEGER) AS Year,
       CAST(COALESCE(SUM(s.OrderQuantity) FILTER (WHERE month(s.OrderDate) = 1), 0) AS BIGINT) AS m01,
       CAST(COALESCE(SUM(s.OrderQuantity) FILTER (WHERE month(s.OrderDate) = 2), 0) AS BIGINT) AS m02,
       CAST(COALESCE(SUM(s.OrderQuantity) FILTER (WHERE month(s.OrderDate) = 3), 0) AS BIGINT) AS m03,
       CAST(COALESCE(SUM(s.OrderQuantity) FILTER (WHERE month(s.OrderDate) = 4), 0) AS BIGINT) AS m04,
       CAST(COALESCE(SUM(s.OrderQuantity) FILTER (WHERE month(s.OrderDate) = 5), 0) AS BIGINT) AS m05,
       CAST(COALESCE(SUM(s.OrderQuantity) FILTER (WHERE month(s.OrderDate) = 6), 0) AS BIGINT) AS m06,
       CAST(COALESCE(SUM(s.OrderQuantity) FILTER (WHERE month(s.OrderDate) = 7), 0) AS BIGINT) AS m07,
       CAST(COALESCE(SUM(s.OrderQuantity) FILTER (WHERE month(s.OrderDate) = 8), 0) AS BIGINT) AS m08,
       CAST(COALESCE(SUM(s.OrderQuantity) FILTER (WHERE month(s.OrderDate) = 9), 0) AS BIGINT) AS m09,
       CAST(COALESCE(SUM(s.OrderQuantity) FILTER (WHERE month(s.OrderDate) = 10), 0) AS BIGINT) AS m10,
       CAST(COALESCE(SUM(s.OrderQuantity) FILTER (WHERE month(s.OrderDate) = 11), 0) AS BIGINT) AS m11,
       CAST(COALESCE(SUM(s.OrderQuantity) FILTER (WHERE month(s.OrderDate) = 12), 0) AS BIGINT) AS m12
FROM sales s JOIN hier h ON h.ProductKey = s.ProductKey WHERE s.OrderDate IS NOT NULL GROUP BY 1, 2
