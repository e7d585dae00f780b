-- Year-over-year growth per country and quarter, split into price and volume.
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
),
quarterly AS (
    SELECT t.Country, CAST(year(l.OrderDate) AS INTEGER) AS Year, CAST(quarter(l.OrderDate) AS INTEGER) AS Quarter,
           COALESCE(SUM(l.OrderQuantity * h.list_price), 0) AS revenue,
           COALESCE(SUM(l.OrderQuantity * (h.list_price - e.list_price)), 0) AS effect
    FROM lines l
    JOIN territories t ON t.SalesTerritoryKey = l.TerritoryKey
    LEFT JOIN history h ON h.ProductKey = l.ProductKey AND l.OrderDate BETWEEN h.valid_from AND COALESCE(h.valid_to, DATE '9999-12-31')
    LEFT JOIN history e ON e.ProductKey = l.ProductKey
        AND l.OrderDate - INTERVAL 1 YEAR BETWEEN e.valid_from AND COALESCE(e.valid_to, DATE '9999-12-31')
    GROUP BY ALL
)
SELECT q.Country, q.Year, q.Quarter, q.revenue, p.revenue AS prior_revenue,
       CASE WHEN p.revenue IS NOT NULL THEN q.effect END AS price_effect,
       q.revenue - p.revenue - q.effect AS volume_effect
FROM quarterly q
LEFT JOIN quarterly p ON p.Country = q.Country AND p.Quarter = q.Quarter AND p.Year = q.Year - 1
