-- Top 10 products by sales lines, labelled by base product.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
)
SELECT BaseProduct, TotalSales FROM (
    SELECT p.ProductKey, split_part(p.ProductName, ' ', 1) AS BaseProduct, CAST(COUNT(*) AS BIGINT) AS TotalSales
    FROM sales s JOIN products p ON p.ProductKey = s.ProductKey
    GROUP BY p.ProductKey, p.ProductName
    ORDER BY TotalSales DESC, p.ProductKey LIMIT 10
)
