-- Rules between frequent pairs with confidence and lift.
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
),
b AS (
    SELECT DISTINCT OrderNumber, ProductKey FROM cur WHERE ProductKey IS NOT NULL
), th AS (
    SELECT COUNT(DISTINCT OrderNumber) AS T, greatest(2, CAST(ceil(0.0005 * COUNT(DISTINCT OrderNumber)) AS BIGINT)) AS s FROM b
), pr AS (
    SELECT x.ProductKey AS product_a, y.ProductKey AS product_b, COUNT(*) AS orders
    FROM b x JOIN b y ON x.OrderNumber = y.OrderNumber AND x.ProductKey < y.ProductKey GROUP BY 1, 2
), fp AS (
    SELECT product_a, product_b, orders, T FROM pr, th WHERE orders >= s
)
, items AS (SELECT ProductKey, COUNT(*) AS n FROM b GROUP BY 1),
r AS (SELECT product_a AS antecedent, product_b AS consequent, orders, T FROM fp UNION ALL SELECT product_b, product_a, orders, T FROM fp)
SELECT r.antecedent, r.consequent, CAST(r.orders AS BIGINT) AS orders,
       CAST(r.orders AS DOUBLE) / ia.n AS confidence,
       (CAST(r.orders AS DOUBLE) / ia.n) / (CAST(ic.n AS DOUBLE) / r.T) AS lift
FROM r JOIN items ia ON ia.ProductKey = r.antecedent JOIN items ic ON ic.ProductKey = r.consequent
WHERE CAST(r.orders AS DOUBLE) / ia.n >= 0.05
