-- Lines, units, revenue, date and customer per order.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT OrderDate, StockDate, upper(trim(OrderNumber)) AS OrderNumber, ProductKey, CustomerKey, TerritoryKey,
               OrderLineItem, OrderQuantity, SourceFile, LoadedAt,
               ROW_NUMBER() OVER (
                   PARTITION BY upper(trim(OrderNumber)), OrderLineItem
                   ORDER BY LoadedAt DESC, OrderQuantity DESC NULLS LAST, OrderDate DESC NULLS LAST, StockDate DESC NULLS LAST,
                            ProductKey DESC NULLS LAST, CustomerKey DESC NULLS LAST, TerritoryKey DESC NULLS LAST,
                            SourceFile DESC NULLS LAST) AS rn
        FROM order_lines
    ) WHERE rn = 1
)
SELECT c.OrderNumber, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COALESCE(SUM(c.OrderQuantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(c.OrderQuantity * p.ProductPrice), 0) AS DECIMAL(22,4)) AS revenue,
       MIN(CASE WHEN regexp_full_match(trim(c.OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(c.OrderDate), '%m/%d/%Y') AS DATE) END) AS order_date, MIN(c.CustomerKey) AS customer_key
FROM cur c LEFT JOIN products p ON p.ProductKey = c.ProductKey GROUP BY 1
