-- Revenue growth against the immediately preceding quarter.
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
q AS (
    SELECT t.Country, CAST(year(l.TransactionDate) AS INTEGER) AS Year, CAST(quarter(l.TransactionDate) AS INTEGER) AS Quarter,
           CAST(COALESCE(SUM(l.Quantity), 0) AS BIGINT) AS units,
           CAST(COALESCE(SUM(l.Quantity * p.ProductPrice), 0) AS DECIMAL(22,4)) AS revenue
    FROM ledger l JOIN territories t ON t.SalesTerritoryKey = l.SalesTerritoryKey
    LEFT JOIN products p ON p.ProductKey = l.ProductKey
    WHERE l.TransactionType = 'Purchase' AND l.TransactionDate IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT a.Country, a.Year, a.Quarter, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN CAST(b.revenue AS DOUBLE) <> 0 THEN (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE)) / CAST(b.revenue AS DOUBLE) END AS qoq_growth
FROM q a LEFT JOIN q b ON b.Country = a.Country AND b.Year * 4 + b.Quarter = a.Year * 4 + a.Quarter - 1
