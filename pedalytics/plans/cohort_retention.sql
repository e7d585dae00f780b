-- Share of each first-purchase month's buyers active k months later.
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
, sz AS (SELECT fm, COUNT(*) AS cohort_size FROM f GROUP BY 1),
a AS (SELECT f.fm, bm.m - f.fm AS k, COUNT(*) AS active FROM bm JOIN f ON f.CustomerKey = bm.CustomerKey GROUP BY 1, 2)
SELECT CAST(a.fm // 12 AS INTEGER) AS cohort_year, CAST(a.fm % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.k AS INTEGER) AS months_since, CAST(a.active AS BIGINT) AS active, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active AS DOUBLE) / sz.cohort_size AS retention
FROM a JOIN sz ON sz.fm = a.fm
