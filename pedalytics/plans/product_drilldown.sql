-- Units and revenue at total, category, subcategory and product level.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
),
rets AS (
    SELECT CASE WHEN regexp_full_match(trim(ReturnDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ReturnDate), '%m/%d/%Y') AS DATE) END AS ReturnDate, TerritoryKey, ProductKey, ReturnQuantity
    FROM product_returns
),
ledger AS (
    SELECT OrderDate AS TransactionDate, OrderNumber, ProductKey, CustomerKey,
           TerritoryKey AS SalesTerritoryKey, OrderLineItem, OrderQuantity AS Quantity,
           'Purchase' AS TransactionType, CAST(NULL AS DATE) AS ReturnDate, 0 AS ReturnQuantity,
           StockDate, OrderQuantity AS NetQuantity
    FROM sales
    UNION ALL
    SELECT ReturnDate, CAST(NULL AS VARCHAR), ProductKey, CAST(NULL AS BIGINT), TerritoryKey,
           CAST(NULL AS INTEGER), 0, 'Return', ReturnDate, ReturnQuantity, CAST(NULL AS DATE),
           -ReturnQuantity
    FROM rets
),
hier AS (
    SELECT p.ProductKey, p.ProductName, p.ProductPrice, p.ProductCost, p.ProductSubcategoryKey,
           sc.SubcategoryName, c.ProductCategoryKey, c.CategoryName
    FROM products p
    JOIN product_subcategories sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
    JOIN product_categories c ON c.ProductCategoryKey = sc.ProductCategoryKey
)
, j AS (
    SELECT h.CategoryName AS categoryname, h.SubcategoryName AS subcategoryname, h.ProductKey AS productkey,
           l.Quantity, l.Quantity * h.ProductPrice AS rev
    FROM ledger l JOIN hier h ON h.ProductKey = l.ProductKey WHERE l.TransactionType = 'Purchase'
)
SELECT CASE GROUPING(categoryname, subcategoryname, productkey) WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category' ELSE 'total' END AS level,
       categoryname, subcategoryname, productkey,
       CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS units, CAST(COALESCE(SUM(rev), 0) AS DECIMAL(22,4)) AS revenue
FROM j GROUP BY ROLLUP (categoryname, subcategoryname, productkey)
