-- Days from stock receipt to order per category.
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
, j AS (
    SELECT h.CategoryName, s.OrderDate - s.StockDate AS lag_days
    FROM sales s JOIN hier h ON h.ProductKey = s.ProductKey WHERE s.OrderDate IS NOT NULL AND s.StockDate IS NOT NULL
)
SELECT CategoryName, CAST(COUNT(*) AS BIGINT) AS lines, CAST(AVG(lag_days) AS DOUBLE) AS avg_lag_days,
       CAST(MIN(lag_days) AS INTEGER) AS min_lag_days, CAST(MAX(lag_days) AS INTEGER) AS max_lag_days,
       CAST(COUNT(*) FILTER (WHERE lag_days < 0) AS BIGINT) AS stock_after_order
FROM j GROUP BY 1
