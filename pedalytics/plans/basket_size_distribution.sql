-- Orders per number of lines.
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
SELECT CAST(n AS BIGINT) AS lines_per_order, CAST(COUNT(*) AS BIGINT) AS orders
FROM (SELECT OrderNumber, COUNT(*) AS n FROM cur GROUP BY 1) GROUP BY 1
