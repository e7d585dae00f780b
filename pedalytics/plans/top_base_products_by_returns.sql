-- Top 10 base products by return rows.
WITH rets AS (
    SELECT CASE WHEN regexp_full_match(trim(ReturnDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ReturnDate), '%m/%d/%Y') AS DATE) END AS ReturnDate, TerritoryKey, ProductKey, ReturnQuantity
    FROM product_returns
)
SELECT split_part(p.ProductName, ' ', 1) AS BaseProduct, CAST(COUNT(*) AS BIGINT) AS TotalReturns
FROM rets r JOIN products p ON p.ProductKey = r.ProductKey
GROUP BY 1 ORDER BY TotalReturns DESC, BaseProduct LIMIT 10
