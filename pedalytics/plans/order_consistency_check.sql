-- Orders whose lines disagree on date, customer or territory.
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
SELECT * FROM (
    SELECT OrderNumber, CAST(COUNT(DISTINCT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END) AS BIGINT) AS distinct_dates,
           CAST(COUNT(DISTINCT CustomerKey) AS BIGINT) AS distinct_customers,
           CAST(COUNT(DISTINCT TerritoryKey) AS BIGINT) AS distinct_territories
    FROM cur GROUP BY 1
) WHERE distinct_dates > 1 OR distinct_customers > 1 OR distinct_territories > 1
