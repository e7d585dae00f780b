-- Daily revenue over the calendar with a trailing seven-day mean.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
),
cal AS (
    SELECT CASE WHEN regexp_full_match(trim(Date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(Date), '%m/%d/%Y') AS DATE) END AS Date FROM calendar_days
)
, d AS (
    SELECT s.OrderDate AS Date, SUM(s.OrderQuantity * p.ProductPrice) AS rev
    FROM sales s LEFT JOIN products p ON p.ProductKey = s.ProductKey WHERE s.OrderDate IS NOT NULL GROUP BY 1
), daily AS (
    SELECT c.Date, CAST(COALESCE(d.rev, 0) AS DECIMAL(22,4)) AS revenue FROM cal c LEFT JOIN d ON d.Date = c.Date
)
SELECT Date, revenue, CAST(AVG(revenue) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS avg_7d FROM daily
