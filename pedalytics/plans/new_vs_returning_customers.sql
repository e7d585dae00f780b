-- Per month, first-time buyers and buyers seen before.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
),
bm AS (
    SELECT DISTINCT CustomerKey, year(OrderDate) * 12 + month(OrderDate) - 1 AS m
    FROM sales WHERE OrderDate IS NOT NULL AND CustomerKey IS NOT NULL
), f AS (
    SELECT CustomerKey, MIN(m) AS fm FROM bm GROUP BY 1
)
SELECT CAST(bm.m // 12 AS INTEGER) AS Year, CAST(bm.m % 12 + 1 AS INTEGER) AS Month,
       CAST(COUNT(*) FILTER (WHERE bm.m = f.fm) AS BIGINT) AS new_buyers,
       CAST(COUNT(*) FILTER (WHERE bm.m > f.fm) AS BIGINT) AS returning_buyers
FROM bm JOIN f ON f.CustomerKey = bm.CustomerKey GROUP BY bm.m
