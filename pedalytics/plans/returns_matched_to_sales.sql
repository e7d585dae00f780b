-- Every sales line with the returned units that it loses, last sold first returned.
-- All events of a product and territory in one sequence: within a day the sales
-- come first, those taken back first at the end, then the day's returns.
WITH typed_sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           OrderNumber, OrderLineItem, ProductKey, CustomerKey, TerritoryKey, OrderQuantity AS Quantity
    FROM order_lines
),
typed_returns AS (
    SELECT CASE WHEN regexp_full_match(trim(ReturnDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(ReturnDate), '%m/%d/%Y') AS DATE) END AS ReturnDate,
           ProductKey, TerritoryKey, ReturnQuantity
    FROM product_returns
),
events AS (
    SELECT row_number() OVER () AS line, *, 0 AS back, CAST(Quantity AS BIGINT) AS change
    FROM typed_sales WHERE Quantity >= 1 AND OrderDate IS NOT NULL AND ProductKey IS NOT NULL AND TerritoryKey IS NOT NULL
    UNION ALL
    SELECT NULL, ReturnDate, NULL, NULL, ProductKey, NULL, TerritoryKey, NULL, 1, -ReturnQuantity
    FROM typed_returns WHERE ReturnQuantity >= 1 AND ReturnDate IS NOT NULL AND ProductKey IS NOT NULL AND TerritoryKey IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY ProductKey, TerritoryKey
        ORDER BY OrderDate, back, OrderNumber DESC NULLS LAST, OrderLineItem DESC NULLS LAST, CustomerKey DESC NULLS LAST, Quantity DESC
    ) AS place FROM events
),
balances AS (
    SELECT *, sum(change) OVER (PARTITION BY ProductKey, TerritoryKey ORDER BY place) AS balance FROM placed
),
heights AS (
    SELECT *, balance - least(0, min(balance) OVER (PARTITION BY ProductKey, TerritoryKey ORDER BY place)) AS height FROM balances
),
lows AS (
    SELECT *, min(height) OVER (
        PARTITION BY ProductKey, TerritoryKey ORDER BY place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS low FROM heights
)
SELECT OrderDate, OrderNumber, OrderLineItem, ProductKey, CustomerKey, Quantity,
       CAST(least(Quantity, height - low) AS BIGINT) AS returned_units,
       CAST(Quantity - least(Quantity, height - low) AS BIGINT) AS NetQuantity
FROM lows WHERE back = 0
UNION ALL
SELECT OrderDate, OrderNumber, OrderLineItem, ProductKey, CustomerKey, Quantity, 0, Quantity
FROM typed_sales WHERE NOT COALESCE(Quantity >= 1 AND OrderDate IS NOT NULL AND ProductKey IS NOT NULL AND TerritoryKey IS NOT NULL, FALSE)
