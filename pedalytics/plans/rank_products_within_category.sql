-- Best-selling products of each category by units, ties sharing a rank.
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
, u AS (
    SELECT h.CategoryName, h.ProductKey, h.ProductName, CAST(COALESCE(SUM(s.OrderQuantity), 0) AS BIGINT) AS units
    FROM sales s JOIN hier h ON h.ProductKey = s.ProductKey GROUP BY 1, 2, 3
)
SELECT * FROM (SELECT *, CAST(RANK() OVER (PARTITION BY CategoryName ORDER BY units DESC) AS INTEGER) AS sales_rank FROM u) WHERE sales_rank <= 5
