-- Monthly revenue at the price of each order date, beside revenue at today's price.
WITH entries AS (
    SELECT ProductKey, valid_from, ListPrice FROM (
        SELECT ProductKey, CASE WHEN regexp_full_match(trim(PriceDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(PriceDate), '%m/%d/%Y') AS DATE) END AS valid_from, ListPrice, LoadedAt
        FROM product_price_lists WHERE ListPrice IS NOT NULL
    ) WHERE valid_from IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ProductKey, valid_from ORDER BY LoadedAt DESC, ListPrice DESC) = 1
),
changes AS (
    SELECT ProductKey, valid_from, ListPrice AS list_price,
           LAG(ListPrice) OVER (PARTITION BY ProductKey ORDER BY valid_from) AS previous_price
    FROM entries
    QUALIFY previous_price IS NULL OR previous_price <> list_price
),
history AS (
    SELECT ProductKey, valid_from,
           CAST(LEAD(valid_from) OVER (PARTITION BY ProductKey ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
           list_price, previous_price
    FROM changes
),
lines AS (
    SELECT * FROM (SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate, ProductKey, TerritoryKey, OrderQuantity FROM order_lines)
    WHERE OrderDate IS NOT NULL
)
SELECT CAST(year(l.OrderDate) AS INTEGER) AS Year, CAST(month(l.OrderDate) AS INTEGER) AS Month,
       COUNT(*) AS lines, COUNT(*) - COUNT(h.list_price) AS unpriced_lines,
       COALESCE(SUM(l.OrderQuantity * h.list_price), 0) AS historical_revenue,
       COALESCE(SUM(l.OrderQuantity * p.ProductPrice), 0) AS current_revenue
FROM lines l
LEFT JOIN history h ON h.ProductKey = l.ProductKey AND l.OrderDate BETWEEN h.valid_from AND COALESCE(h.valid_to, DATE '9999-12-31')
LEFT JOIN products p ON p.ProductKey = l.ProductKey
GROUP BY ALL
