-- Customers, buyers and revenue per annual income band.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
),
per AS (
    SELECT s.CustomerKey, COUNT(*) AS lines, SUM(s.OrderQuantity * p.ProductPrice) AS rev
    FROM sales s LEFT JOIN products p ON p.ProductKey = s.ProductKey WHERE s.CustomerKey IS NOT NULL GROUP BY 1
)
, c AS (
    SELECT CustomerKey, CASE WHEN regexp_full_match(replace(regexp_replace(trim(AnnualIncome), '^\$', ''), ',', ''), '[0-9]+') THEN CAST(replace(regexp_replace(trim(AnnualIncome), '^\$', ''), ',', '') AS DECIMAL(38,0)) END AS income FROM customers
)
SELECT CASE WHEN income IS NULL THEN 'unknown' WHEN income < 40000 THEN '<40000' WHEN income < 80000 THEN '40000-79999'
            WHEN income < 120000 THEN '80000-119999' ELSE '120000+' END AS income_band,
       CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(per.lines) AS BIGINT) AS buyers,
       CAST(COALESCE(SUM(per.rev), 0) AS DECIMAL(22,4)) AS revenue
FROM c LEFT JOIN per ON per.CustomerKey = c.CustomerKey GROUP BY 1
