-- Fact rows and net units per transaction year.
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
SELECT CAST(year(TransactionDate) AS INTEGER) AS TransactionYear, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(NetQuantity) AS BIGINT) AS net_quantity
FROM ledger GROUP BY 1
