-- Customers by profit, with those who bring the first 80% of all gains.
WITH entries AS (
    SELECT ProductKey, valid_from, ListPrice FROM (
        SELECT ProductKey, CASE WHEN regexp_full_match(trim(PriceDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(PriceDate), '%m/%d/%Y') AS DATE) END AS valid_from, ListPrice, LoadedAt FROM product_price_lists WHERE ListPrice IS NOT NULL
    ) WHERE valid_from IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ProductKey, valid_from ORDER BY LoadedAt DESC, ListPrice DESC) = 1
),
history AS (
    SELECT ProductKey, valid_from, LEAD(valid_from) OVER (PARTITION BY ProductKey ORDER BY valid_from) AS next_from, ListPrice FROM entries
),
current_lines AS (
    SELECT * FROM (
        SELECT upper(trim(OrderNumber)) AS OrderNumber, OrderLineItem, CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
               ProductKey, CustomerKey, OrderQuantity, LoadedAt
        FROM order_lines
    )
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY OrderNumber, OrderLineItem
        ORDER BY LoadedAt DESC NULLS LAST, OrderQuantity DESC NULLS LAST, ProductKey DESC NULLS LAST, CustomerKey DESC NULLS LAST, OrderDate DESC NULLS LAST) = 1
),
discounts AS (
    SELECT upper(trim(OrderNumber)) AS OrderNumber, OrderLineItem, UnitPrice FROM line_discounts WHERE UnitPrice IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY upper(trim(line_discounts.OrderNumber)), OrderLineItem ORDER BY LoadedAt DESC NULLS LAST, UnitPrice) = 1
),
repaid AS (
    SELECT upper(trim(r.OrderNumber)) AS OrderNumber, OrderLineItem, SUM(RefundAmount) AS amount
    FROM (SELECT DISTINCT * FROM refunds) r GROUP BY ALL
),
priced AS (
    SELECT l.* EXCLUDE (LoadedAt), COALESCE(d.UnitPrice, h.ListPrice) AS unit_price, COALESCE(r.amount, 0) AS refunded, p.ProductCost
    FROM current_lines l
    LEFT JOIN discounts d ON d.OrderNumber = l.OrderNumber AND d.OrderLineItem = l.OrderLineItem
    LEFT JOIN repaid r ON r.OrderNumber = l.OrderNumber AND r.OrderLineItem = l.OrderLineItem
    LEFT JOIN history h ON h.ProductKey = l.ProductKey AND l.OrderDate >= h.valid_from AND (h.next_from IS NULL OR l.OrderDate < h.next_from)
    LEFT JOIN (SELECT DISTINCT ProductKey, ProductCost FROM products) p ON p.ProductKey = l.ProductKey
),
line_profit AS (
    SELECT OrderNumber, OrderLineItem, OrderDate, ProductKey, CustomerKey, OrderQuantity, unit_price,
           OrderQuantity * unit_price AS received, refunded, OrderQuantity * ProductCost AS cost,
           OrderQuantity * unit_price - refunded - OrderQuantity * ProductCost AS profit
    FROM priced
),
per_customer AS (
    SELECT CustomerKey, SUM(received) AS received, SUM(refunded) AS refunded, SUM(profit) AS profit
    FROM line_profit WHERE CustomerKey IS NOT NULL AND profit IS NOT NULL GROUP BY CustomerKey
),
ranked AS (
    SELECT *, RANK() OVER (ORDER BY profit DESC) AS profit_rank,
           COALESCE(SUM(profit) OVER (ORDER BY profit DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - SUM(profit) OVER (PARTITION BY profit), 0) AS profit_before
    FROM per_customer
)
SELECT *, profit > 0 AND profit_before < 0.8 * (SELECT SUM(profit) FROM per_customer WHERE profit > 0) AS core FROM ranked
