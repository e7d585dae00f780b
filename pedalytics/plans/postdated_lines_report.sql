-- Sales lines whose order date lies after the day they landed.
WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trim(OrderDate), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
        CASE WHEN regexp_full_match(trim(StockDate), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate)
    FROM order_lines
)
SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity, SourceFile, LoadedAt,
       CAST(OrderDate - CAST(LoadedAt AS DATE) AS INT) AS days_ahead
FROM typed WHERE OrderDate > CAST(LoadedAt AS DATE)
