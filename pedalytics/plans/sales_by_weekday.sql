-- Lines, units and revenue per weekday.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
),
cal AS (
    SELECT CASE WHEN regexp_full_match(trim(Date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(Date), '%m/%d/%Y') AS DATE) END AS Date FROM calendar_days
)
SELECT CAST(dayofweek(c.Date) + 1 AS INTEGER) AS DayOfWeekNumber, dayname(c.Date) AS DayOfWeekName,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COALESCE(SUM(s.OrderQuantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(s.OrderQuantity * p.ProductPrice), 0) AS DECIMAL(22,4)) AS revenue
FROM sales s JOIN cal c ON c.Date = s.OrderDate LEFT JOIN products p ON p.ProductKey = s.ProductKey
GROUP BY 1, 2
