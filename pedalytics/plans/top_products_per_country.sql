-- Three best-selling products by units per country, ties sharing a rank.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
)
, u AS (
    SELECT t.Country, s.ProductKey, CAST(COALESCE(SUM(s.OrderQuantity), 0) AS BIGINT) AS units
    FROM sales s JOIN territories t ON t.SalesTerritoryKey = s.TerritoryKey WHERE s.ProductKey IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM (SELECT *, CAST(RANK() OVER (PARTITION BY Country ORDER BY units DESC) AS INTEGER) AS country_rank FROM u) WHERE country_rank <= 3
