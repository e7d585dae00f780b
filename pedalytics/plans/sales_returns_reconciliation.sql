-- Sold, returned and net units per product and month.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
),
rets AS (
    SELECT CASE WHEN regexp_full_match(trim(ReturnDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ReturnDate), '%m/%d/%Y') AS DATE) END AS ReturnDate, TerritoryKey, ProductKey, ReturnQuantity
    FROM product_returns
)
, s AS (
    SELECT ProductKey, CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month, SUM(OrderQuantity) AS sold
    FROM sales WHERE ProductKey IS NOT NULL AND OrderDate IS NOT NULL GROUP BY 1, 2, 3
), r AS (
    SELECT ProductKey, CAST(year(ReturnDate) AS INTEGER) AS Year, CAST(month(ReturnDate) AS INTEGER) AS Month, SUM(ReturnQuantity) AS ret
    FROM rets WHERE ProductKey IS NOT NULL AND ReturnDate IS NOT NULL GROUP BY 1, 2, 3
)
SELECT COALESCE(s.ProductKey, r.ProductKey) AS ProductKey, COALESCE(s.Year, r.Year) AS Year, COALESCE(s.Month, r.Month) AS Month,
       CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold_units, CAST(COALESCE(r.ret, 0) AS BIGINT) AS returned_units,
       CAST(COALESCE(s.sold, 0) - COALESCE(r.ret, 0) AS BIGINT) AS net_units
FROM s FULL JOIN r ON r.ProductKey = s.ProductKey AND r.Year = s.Year AND r.Month = s.Month
