-- Revenue per country and its share of the total.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
)
, g AS (
    SELECT t.Country, CAST(COALESCE(SUM(s.OrderQuantity * p.ProductPrice), 0) AS DECIMAL(22,4)) AS revenue
    FROM sales s JOIN territories t ON t.SalesTerritoryKey = s.TerritoryKey
    LEFT JOIN products p ON p.ProductKey = s.ProductKey GROUP BY 1
)
SELECT Country, revenue, CASE WHEN CAST(SUM(revenue) OVER () AS DOUBLE) <> 0 THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share FROM g
