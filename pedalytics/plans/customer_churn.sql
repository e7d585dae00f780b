-- Share of each month's buyers who do not buy the next month.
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
)
, bm AS (
    SELECT DISTINCT CustomerKey, year(TransactionDate) * 12 + month(TransactionDate) - 1 AS m
    FROM ledger WHERE TransactionType = 'Purchase' AND CustomerKey IS NOT NULL AND TransactionDate IS NOT NULL
), per AS (
    SELECT a.m, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE b.CustomerKey IS NULL) AS churned
    FROM bm a LEFT JOIN bm b ON b.CustomerKey = a.CustomerKey AND b.m = a.m + 1
    GROUP BY a.m
)
SELECT CAST(m // 12 AS INTEGER) AS Year, CAST(m % 12 + 1 AS INTEGER) AS Month, CAST(buyers AS BIGINT) AS buyers,
       CAST(churned AS BIGINT) AS churned, CAST(churned AS DOUBLE) / buyers AS churn_rate
FROM per WHERE m < (SELECT MAX(m) FROM per)
