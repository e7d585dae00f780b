-- Units sold and returned per subcategory and the return rate.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
),
rets AS (
    SELECT CASE WHEN regexp_full_match(trim(ReturnDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ReturnDate), '%m/%d/%Y') AS DATE) END AS ReturnDate, TerritoryKey, ProductKey, ReturnQuantity
    FROM product_returns
)
, u AS (
    SELECT ProductKey, OrderQuantity AS sold, CAST(NULL AS INTEGER) AS ret FROM sales
    UNION ALL SELECT ProductKey, NULL, ReturnQuantity FROM rets
), g AS (
    SELECT sc.ProductSubcategoryKey, sc.SubcategoryName,
           CAST(COALESCE(SUM(u.sold), 0) AS BIGINT) AS sold_units, CAST(COALESCE(SUM(u.ret), 0) AS BIGINT) AS returned_units
    FROM u JOIN products p ON p.ProductKey = u.ProductKey
    JOIN product_subcategories sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
    GROUP BY 1, 2
)
SELECT *, CASE WHEN sold_units <> 0 THEN CAST(returned_units AS DOUBLE) / sold_units END AS return_rate FROM g
