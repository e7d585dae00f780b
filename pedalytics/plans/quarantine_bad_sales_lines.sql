-- Landed sales lines breaking a rule, with the first rule broken.
WITH j AS (
    SELECT o.*, p.ProductKey AS pk, c.CustomerKey AS ck
    FROM order_lines o LEFT JOIN products p ON p.ProductKey = o.ProductKey LEFT JOIN customers c ON c.CustomerKey = o.CustomerKey
), r AS (
    SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity, SourceFile, LoadedAt,
           CASE WHEN (CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END) IS NULL THEN 'bad_order_date'
                WHEN ProductKey IS NULL THEN 'missing_product'
                WHEN pk IS NULL THEN 'unknown_product'
                WHEN CustomerKey IS NULL THEN 'missing_customer'
                WHEN ck IS NULL THEN 'unknown_customer'
                WHEN OrderQuantity IS NULL OR OrderQuantity < 1 THEN 'bad_quantity' END AS reason
    FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
